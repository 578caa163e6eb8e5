"""Benchmark passages found in a corpus and removed from it.

The benchmark's items are cut into windows of consecutive words, and the hashes of all windows
form one small table that every task holds. Each document's windows are hashed in turn and
looked up there; a hit counts only if the words themselves are equal. Overlapping hits merge
into spans, which are cut out, or cost the document its place if too much of it is left bare.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.expressions import bind, free_name
from velolake.session import small_lookup

# Consecutive words that make a passage.
WINDOW = 10
# Words are letters, digits and all signs beyond ASCII; the other ASCII signs separate them.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Share of a document's words that may lie in benchmark passages before the document goes.
MAX_SHARE = 0.5


def passage_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lowered, f"[{BETWEEN}]+", -1), "")


def window_hash(hashes: Column, start: Column, size: Column, window: int) -> Column:
    """Hash of the ``size`` word hashes from ``start`` (from 0), at most ``window``."""
    return F.xxhash64(*[F.when(F.lit(i) < size, F.get(hashes, start + F.lit(i))) for i in range(window)])


def item_windows(items: DataFrame, item_id_col: str, text_col: str, window: int) -> DataFrame:
    """``hash, wanted, items``: each distinct window of the items and the ids of those that hold it.

    An item of fewer than ``window`` words, but not none, is one window.
    """
    words = items.select(F.col(item_id_col).cast("string").alias("item"), passage_words(F.col(text_col)).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    cut = words.where(F.size("words") > 0).select(
        "item", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("wanted"))
    held = cut.groupBy("wanted").agg(F.collect_set("item").alias("items"))
    hashed = held.select("wanted", "items", F.transform("wanted", lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.select(window_hash(F.col("hashes"), F.lit(0), F.size("wanted"), window).alias("hash"), "wanted", "items")


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the numbers (from 1) of the words inside benchmark windows, in no order, and
    ``items`` the ids of the items whose windows occur, as sorted strings. NULL, empty and
    word-free texts have no words and no hits, and such items match nothing; an item without an id
    is found but not named; repeated rows each get a row; an empty table gives no rows. Other
    columns are not read.
    """
    wanted = small_lookup(item_windows(items, item_id_col, item_text_col, window))
    sizes = sorted(r.size for r in wanted.select(F.size("wanted").alias("size")).distinct().collect())  # at most `window`
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       passage_words(F.col(text_col)).alias("words"))
    # Every document also sends place 0, which matches nothing, so that clean ones stay. The outer forms
    # spare a filter that would hash the words twice; only rows that meet a passage copy their words.
    hashes = F.concat(F.array(F.lit(0).cast("long")), F.transform("words", lambda w: F.xxhash64(w)))
    hashed = read.select("row", "id", "words", F.size("words").alias("n_words"), hashes.alias("hashes"))
    places = hashed.select("*", F.posexplode_outer("hashes").alias("at", "own_hash"))
    cut = places.select("*", F.explode_outer(F.lit(sizes).cast("array<int>")).alias("size")).where(
        (F.col("at") == 0) | (F.col("at") + F.col("size") <= F.col("n_words") + 1))
    key = F.when(F.col("at") == 0, F.xxhash64("row")).otherwise(window_hash(F.col("hashes"), F.col("at"), F.col("size"), window))
    scanned = cut.select("row", "id", "words", "n_words", "at", key.alias("key"))
    same = (F.col("key") == F.col("hash")) & (F.col("at") > 0)
    for i in range(window):
        word = F.get("wanted", F.lit(i))
        same &= word.isNull() | (F.get("words", F.col("at") + F.lit(i - 1)) == word)
    met = scanned.join(wanted, same, "left").where((F.col("at") == 0) | F.col("hash").isNotNull()).select(
        "row", "id", "n_words", "items", F.when(F.col("at") > 0, F.struct("at", F.size("wanted").alias("size"))).alias("hit"))
    found = met.groupBy("row", "id", "n_words").agg(F.collect_list("hit").alias("hits"), F.collect_set("items").alias("items"))
    inside = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["at"], hit["at"] + hit["size"] - 1)))
    return found.select(F.col("id").alias(id_col), "n_words", F.array_distinct(inside).alias("hits"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", max_share: float = MAX_SHARE,
                    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: their words go, with what follows each up to the next word.

    Documents of whose words more than ``max_share`` lie in passages are dropped whole. All other
    columns, and texts without a passage, NULL ones included, stay as they are; see
    :func:`find_passages` for odd rows.
    """
    key, hits, n_words = (free_name(name, docs) for name in ("text_key", "hits", "n_words"))
    keyed = docs.withColumn(key, F.md5(F.col(text_col).cast("binary")))
    found = find_passages(keyed, items, key, text_col, item_id_col, item_text_col, window)
    marked = found.where(F.size("hits") > 0).dropDuplicates([key]).select(
        F.col(key), F.col("hits").alias(hits), F.col("n_words").alias(n_words))
    joined = keyed.join(small_lookup(marked), key, "left").where(
        F.col(hits).isNull() | (F.size(hits) <= max_share * F.col(n_words)))
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"[^{BETWEEN}]+[{BETWEEN}]*"), F.lit(0))
    start = F.regexp_extract(F.col(text_col), f"^[{BETWEEN}]*", 0)
    kept = F.array_except(F.sequence(F.lit(1), F.col(n_words)), hits)
    cleaned = bind(pieces, lambda p: F.concat(start, F.array_join(F.transform(kept, lambda i: F.get(p, i - 1)), "")))
    return joined.withColumn(text_col, F.when(F.col(hits).isNotNull(), cleaned).otherwise(F.col(text_col))).select(*docs.columns)
