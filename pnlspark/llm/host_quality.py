"""Quality rules judged per document and per host, in DataFrame expressions only.

Documents are measured once; failures of the base rules are counted per host; each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to the
hosts' own rates; hosts whose shrunk rate is too high are rejected with all their
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.sources.snapshot import materialize

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_HOST_FAILURE_RATE = 0.5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Most texts repeat no window, which a set of the windows' hashes tells. For the others
    the hashes are sorted with their positions, so equal windows meet as neighbours; the
    repeated positions are sorted again and each adds the words up to the next repeated
    window, three at most.
    """

    def hashes(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        )

    def placed(h: Column) -> Column:
        return F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = F.transform(
            s,
            lambda e, j: F.when(
                (e["h"] == F.get(s, j - 1)["h"]) | (e["h"] == F.get(s, j + 1)["h"]), e["i"]
            ),
        )
        return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - i, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    def of_hashes(h: Column) -> Column:
        some = F.size(F.array_distinct(h)) < F.size(h)
        return F.when(some, _let(placed(h), lambda s: _let(repeated(s), covered))).otherwise(F.lit(0).cast("long"))

    return _let(hashes(words), of_hashes)


def text_measures(text: Column) -> dict[str, Column]:
    """The measures of a text that is not null; words are runs without ASCII white space."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(NOT_SPACE)))
    return {
        "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "of_words": _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n"),
                F.length(F.array_join(w, "")).cast("long").alias("chars"),
                _repeated_words(w).alias("repeated"),
            ),
        ),
    }


def measure_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host: Column | str = "source"
) -> DataFrame:
    """(id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)
    of every row; a null text has no words and fails."""
    host = F.col(host) if isinstance(host, str) else host
    texts = docs.select(F.col(id_col).alias("id"), host.alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = texts.select("id", "host", *[c.alias(name) for name, c in text_measures(F.col("text")).items()])
    n, repeated = F.col("of_words.n"), F.col("of_words.repeated")
    return measured.select(
        "id",
        "host",
        n.alias("n_words"),
        F.col("of_words.chars").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        ((n < MIN_WORDS) | (repeated > MAX_REPEATED_SHARE * n)).alias("base_failed"),
    )


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, n_docs, n_failed, shrunk_rate, host_rejected) of every host that is not null.

    The prior is a beta distribution with the mean and variance of the hosts' failure
    rates (method of moments). Where the rates vary too little or too much for that, as
    with a single host, it counts as one document at the mean rate.
    """
    hosts = measured.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"))
    strength = F.col("mean") * (1 - F.col("mean")) / F.nullif(F.col("var"), F.lit(0.0)) - 1
    prior = spread.select("mean", F.coalesce(F.greatest(strength, F.lit(1.0)), F.lit(1.0)).alias("strength"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return (
        hosts.crossJoin(F.broadcast(prior))
        .withColumn("shrunk_rate", shrunk)
        .select("host", "n_docs", "n_failed", "shrunk_rate", (F.col("shrunk_rate") > max_rate).alias("host_rejected"))
    )


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host: Column | str = "source",
    max_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """One row per input row: its measures, ``base_failed``, ``host_rejected`` and ``kept``.

    A document is kept when it passes the base rules and its host is not rejected. A null
    host is no host and rejects nothing. The measures are written once to the shared
    folder, since both the host counts and the result read them.
    """
    measured = materialize(measure_documents(docs, id_col, text_col, host), "host-quality")
    rejected = host_verdicts(measured, max_rate).filter("host_rejected").select("host", "host_rejected")
    return measured.join(rejected, "host", "left").select(
        "id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.coalesce("host_rejected", F.lit(False)).alias("host_rejected"),
        (~F.col("base_failed") & F.col("host_rejected").isNull()).alias("kept"),
    )
