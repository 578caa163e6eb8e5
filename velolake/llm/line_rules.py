"""Quality rules on lines: boilerplate that recurs over a host's documents is removed.

Lines are normalised and hashed together with their host, and the distinct documents that hold
each are counted. Lines above the limit are removed, and a document that loses most of its text
with them is rejected. Exact copies of one document count once: documents are told apart by the
hash of their whole text. Each text is read once, into measures and line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.expressions import BLANKS, bind, words
from velolake.session import cut_lineage, small_lookup

WINDOW = 8
# Documents of one host that may share a line before it counts as boilerplate.
MAX_DOCUMENTS = 100
# Share of a document's line characters that must remain without boilerplate.
MIN_REMAINING = 0.3
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur at least twice; ``tokens`` must be bound."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (window - 1), F.lit(0)))
    hashes = F.transform(starts, lambda _, i: F.xxhash64(F.slice(tokens, i + 1, window)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda s, i: F.when(i == 0, window).otherwise(
            F.least(F.lit(window), s - F.get(at, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, i: F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False)))
        return bind(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def counted(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bind(ranked, repeats))

    return bind(hashes, counted)


def line_key(line: Column, host: Column) -> Column:
    """Hash of a normalised line (lower case, single blanks, no blank ends) on its host."""
    return F.xxhash64(host, F.trim(F.regexp_replace(F.lower(line), BLANKS, " ")))


def worded_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def text_measures(text: Column) -> Column:
    """Struct of word and line measures of a text: see :func:`judge_lines`."""
    lines = bind(worded_lines(text), lambda w: F.size(w) - F.size(F.array_distinct(w)))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), lines.cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                max_documents: int = MAX_DOCUMENTS, min_remaining: float = MIN_REMAINING) -> DataFrame:
    """One row per document with its measures and the verdict of the line rules.

    Columns: id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``, ``base_failed`` (too
    few or too repetitive words), ``kept``, ``text_key`` (hash of the text) and ``boilerplate``
    (keys of the document's lines above the limit). NULL texts count as empty and are rejected
    for having no words; documents without a host form a host of their own; repeated rows each
    get a row; an empty table gives no rows.
    """
    text, host = F.coalesce(F.col(text_col), F.lit("")), F.col(host_col)
    keyed = F.transform(worded_lines(text), lambda line: F.struct(
        line_key(line, host).alias("key"), F.length(F.trim(line)).alias("chars")))
    read = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
        text_measures(text).alias("m"), keyed.alias("lines")))
    lines = read.select("_row", "text_key", F.explode("lines").alias("line")).select("_row", "text_key", "line.*")
    common = lines.select("key", "text_key").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > max_documents).select("key")
    hits = lines.join(small_lookup(common), "key").groupBy("_row").agg(
        F.sum("chars").alias("lost"), F.collect_set("key").alias("boilerplate"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    remaining = F.col("chars") - F.coalesce("lost", F.lit(0))
    return read.select("_row", "id", "text_key", "m.*", chars.alias("chars")).join(hits, "_row", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (remaining >= min_remaining * F.col("chars"))).alias("kept"),
        "text_key", F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **limits: float) -> DataFrame:
    """``docs`` without rejected documents and, in the others' texts, without boilerplate lines.

    All columns stay as they are but ``text_col``; see :func:`judge_lines` for odd rows.
    """
    verdicts = judge_lines(docs, id_col, text_col, host_col, **limits)
    # Only documents that change are looked up; equal ids with equal texts on one host agree.
    changed = verdicts.where(~F.col("kept") | (F.size("boilerplate") > 0)).select(
        F.col(id_col).alias("_id"), F.col("text_key").alias("_text_key"), F.col("kept").alias("_kept"),
        F.col("boilerplate").alias("_boilerplate")).groupBy("_id", "_text_key").agg(
        F.max("_kept").alias("_kept"), F.flatten(F.collect_set("_boilerplate")).alias("_boilerplate"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = docs.withColumn("_key", F.xxhash64(text)).join(
        small_lookup(changed), F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")), "left")
    left = F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(
        F.col("_boilerplate"), line_key(line, F.col(host_col)))), "\n")
    return joined.where(F.coalesce("_kept", F.lit(True))).withColumn(
        text_col, F.when(F.size("_boilerplate") > 0, left).otherwise(F.col(text_col))).select(*docs.columns)
