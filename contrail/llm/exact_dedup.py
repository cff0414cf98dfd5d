"""Exact duplicates by deterministic block naming.

A text is cut into blocks of a fixed size, and every different block gets a name. Then adjacent
names are taken in pairs, and every different pair gets a name, until one name stands for the whole
text. A name is made of hashes and has been checked: at every level the different blocks (or pairs) are
counted under their names, and while any two share one, all names of the level get a hash more. So texts
are equal exactly when their last names and their numbers of blocks are.

Only different blocks are shuffled, after each task has dropped its own repeats; a text that a third of
all rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import BLANKS, stored, with_groups

#: Characters in a block.
BLOCK = 512
#: Hashes that names begin with. Two of 64 bits tell 10^11 blocks apart but for one case in 10^16.
HASHES = 2


def _name(item: Column, hashes: int, bits: int) -> Column:
    # The number comes first: it seeds the hash, so that items which agree in one hash differ in the next.
    return F.concat(*[F.hex(F.shiftrightunsigned(F.xxhash64(F.lit(i), item), 64 - bits)) for i in range(hashes)])


def _hashes(items: DataFrame, bits: int) -> int:
    """How many hashes make the names of all different items (column ``item``) differ."""
    hashes = HASHES
    while True:
        sharing = items.select("item", _name(F.col("item"), hashes, bits).alias("name")).distinct().groupBy("name").count()
        if (sharing.agg(F.max("count")).first()[0] or 0) <= 1:
            return hashes
        hashes += 1


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _pairs(names: Column) -> Column:
    """Adjacent names as "left,right"; a last one without a partner as "left,"."""
    halves = F.sequence(F.lit(0), F.greatest((F.size(names) - 1) / 2, F.lit(0)).cast("int"))
    return F.transform(halves, lambda i: F.concat(F.get(names, i * 2), F.lit(","), F.coalesce(F.get(names, i * 2 + 1), F.lit(""))))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical once each run of ASCII white space has become one blank; null
    counts as empty. The row with the smallest id stays, null ids last; of rows that repeat an id and
    its text one stays. An empty table gives an empty result. ``bits`` is the width of a hash.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), f"[{BLANKS}]+", " ")
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))

    def named(rows: DataFrame, cut: Callable[[Column], Column], column: str) -> Column:
        hashes = _hashes(rows.select(F.explode(cut(F.col(column))).alias("item")), bits)
        return F.transform(cut(F.col(column)), lambda x: _name(x, hashes, bits))

    blocks = named(texts, _blocks, "text")
    rows = stored(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), blocks.alias("names"), F.monotonically_increasing_id().alias("row")), "block-names")
    tree = rows.select("row", F.size("names").alias("blocks"), "names")
    while (tree.agg(F.max(F.size("names"))).first()[0] or 0) > 1:
        open_rows = F.size("names") > 1
        above = named(tree.where(open_rows), _pairs, "names")
        tree = stored(tree.withColumn("names", F.when(open_rows, above).otherwise(F.col("names"))), "pair-names")
    identity = tree.select("row", F.struct("blocks", F.get("names", F.lit(0)).alias("name")).alias("identity"))
    digests = rows.select("row", "doc_id", "text_sha256").join(identity, "row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return with_groups(digests, ["identity"], order).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
