"""Flat summaries of the operators' results, with digests in place of texts, for comparing runs and corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.chat import format_chats, extract_loss_texts, parse_turns
from shelfcast.llm.expressions import integer_array_literal, let
from shelfcast.llm.periodic_runs import periodic_runs
from shelfcast.llm.whitening import fit_whitening, is_valid_vector


def chat_report(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's transcript and loss-span text, parsed from its formatted windows.

    SHA-256 digests cannot be merged, so unlike ``format_chats`` this collects each conversation into one row.
    """
    windows = format_chats(turns)
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_windows = windows.withColumn("turns", new_turns).select(
        "conv_id",
        "first_turn",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("said"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "learnt"
        ),
        F.length("text").alias("formatted_chars"),
    )
    conversations = parsed_windows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("first_turn", "said", "learnt"))).alias(
            "windows"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    loss_text = F.array_join("windows.learnt", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.said", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repetitive run, and digests of its runs and collapsed text.

    Ties in repeat count go to the first run. The four columns describing that run are null if there are no runs.
    """

    def select_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    doc_runs = periodic_runs(docs).withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), select_more_repetitive)
    )
    return doc_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitening_report(vectors: DataFrame, n_components: int = 16) -> DataFrame:
    """Return one row per component for each valid integer-valued ``embedding``, such as a quantised vector.

    Returns:
        ``vec_id``; the one-based ``component``; ``n``, the number of distinct vectors; ``deviation``, the exact
        squared distance from their mean times ``n`` squared, null on 64-bit overflow; the ``whitened``
        coordinate; the component's ``explained`` variance ratio; the model's ``identity_error``.
    """
    model = fit_whitening(vectors, n_components)
    vector = F.col("embedding")
    n = F.lit(model.moments.n_rows).cast("bigint")
    zero = F.lit(0).cast("bigint")

    def squared_deviation(value: Column, total: Column) -> Column:
        return let(
            F.try_subtract(F.try_multiply(n, F.coalesce(value, zero)), total),
            lambda x: F.try_multiply(x, x),
        )

    # Integer sums stored as doubles are only guaranteed to be exact below 2**53.
    if abs(model.moments.sums).max() < 2**53:
        squares = F.zip_with(
            vector,
            integer_array_literal(map(int, model.moments.sums)),
            squared_deviation,
        )
        deviation = F.aggregate(
            squares, zero, lambda acc, square: F.try_add(acc, square)
        )
    else:
        deviation = F.lit(None).cast("bigint")
    whitened = vectors.where(is_valid_vector(vector)).select(
        "vec_id",
        deviation.alias("deviation"),
        model.whiten(vector).alias("coordinates"),
    )
    return whitened.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )
