"""Quality rules for documents, judged together with the host they come from.

Each document is measured once: words, symbols, repeated lines and repeated
three-word windows.  Hard rules reject a document by themselves.  Soft rules
only hint at junk, so they count where the whole host looks bad: failures are
added up by host, each rate is shrunk towards the corpus with a beta prior
fitted to all hosts, and a document that fails a soft rule goes only if its
host's shrunk rate for that rule is above a limit.  A host with few documents
thus needs more evidence than one with many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.rows import keep_rows, row_key
from notilake.llm.tables import load
from notilake.sources import storage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A host is bad for a soft rule when more than this share of its documents, after shrinking, fail it.
HOST_LIMIT = 0.5
WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"

# Soft rules over the measures of a document.
SOFT_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
}


def measure(docs: DataFrame) -> DataFrame:
    """One row of counts per document row, without its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.expr("trim(BOTH ' \\t\\n\\u000b\\u000c\\r' FROM text)")
    base = docs.select("doc_id", F.col("source").alias("host"), text.alias("text"))
    split = base.select(
        "doc_id", "host", row_key().alias("row_key"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, f"[{WHITE_SPACE}]+")).alias("words"),
        F.expr(f"filter(split(text, '\\n', -1), x -> x rlike '[^{WHITE_SPACE}]')".replace("\\x", "\\\\x")).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
    )
    counted = split.select(
        "doc_id", "host", "row_key", "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    # Sorted by hash and then position, equal windows lie together and still tell where they are.
    windows = F.expr("""
      sort_array(transform(
        zip_with(zip_with(slice(hashes, 1, greatest(n_words - 2, 0)), slice(hashes, 2, greatest(n_words - 2, 0)),
                          (a, b) -> shiftleft(a, 1) ^ b),
                 slice(hashes, 3, greatest(n_words - 2, 0)), (ab, c) -> shiftleft(ab, 1) ^ c),
        (x, i) -> struct(x AS hash, i AS at)))""")
    counted = counted.withColumn("windows", windows)
    repeats = F.expr("""
      sort_array(transform(
        filter(windows, (x, i) -> x.hash = get(windows, i + 1).hash OR x.hash = get(windows, i - 1).hash),
        x -> x.at))""")
    covered = F.expr("""
      coalesce(aggregate(repeats, named_struct('last', -3, 'n', 0),
        (s, x) -> named_struct('last', x, 'n', s.n + least(3, x - s.last)), s -> s.n), 0)""")
    return counted.withColumn("repeats", repeats).select(
        "doc_id", "host", "row_key",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        covered.alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Per host, which soft rules its documents fail too often: (host, bad_<rule> ...).

    The prior's mean is the corpus failure rate and its strength follows
    from how far hosts lie apart (method of moments).
    """
    fails = [F.count_if(F.expr(rule)).alias(name) for name, rule in SOFT_RULES.items()]
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), *fails)
    moments = []
    for name in SOFT_RULES:
        rate = F.col(name) / F.col("n")
        mean = F.sum(name) / F.sum("n")
        spread = F.coalesce(F.var_samp(rate), F.lit(0.0))
        strength = F.when(spread > 0, F.greatest(F.lit(1.0), mean * (1 - mean) / F.nullif(spread, F.lit(0.0)) - 1))
        moments += [mean.alias(f"mean_{name}"), F.coalesce(strength, F.lit(1.0)).alias(f"strength_{name}")]
    prior = hosts.agg(*moments)  # one row
    shrunk = [
        ((F.col(name) + F.col(f"mean_{name}") * F.col(f"strength_{name}")) / (F.col("n") + F.col(f"strength_{name}"))
         > limit).alias(f"bad_{name}")
        for name in SOFT_RULES
    ]
    return hosts.crossJoin(F.broadcast(prior)).select("host", *shrunk)


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document row: the counts, ``base_failed`` and ``kept``.

    A null text has no words and fails.  Rows without a source form one host.
    Repeated rows are judged alike, each on its own row.
    """
    storage.checkpoint_root(docs.sparkSession)
    measured = measure(docs).checkpoint()  # numbers only; read again for the hosts
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    verdicts = host_verdicts(measured).withColumnRenamed("host", "judged_host")
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    soft = F.lit(False)
    for name, rule in SOFT_RULES.items():
        soft = soft | (F.col(f"bad_{name}") & F.expr(rule))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~soft)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return keep_rows(docs, judge(docs).where("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(load(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host",
    )
