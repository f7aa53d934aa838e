"""Size-bounded bitmaps of integer sets, broadcast to avoid shuffling wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantroom.scratch import materialize

# Up to this many rows, a shuffle is faster than building a bitmap.
FEW_ROWS = 100_000

# A page is 64 words of 64 bits. Broadcasts are capped at this many pages (64 MB of words).
MAX_PAGES = 1 << 17
_PAGE_BITS = 1 << 12

_FILTER_BITS_PER_HASH = 32


def has_few_rows(rows: DataFrame) -> bool:
    """Return whether there are at most ``FEW_ROWS`` rows, without running a full count."""
    return rows.select().offset(FEW_ROWS).isEmpty()


def build_bitmap_words(rows: DataFrame, position: Column) -> DataFrame:
    """Pack bit positions into one row per 64-bit ``word``, with its set ``bits``, ``_page`` and ``row_count``."""
    grouped = rows.select(position.cast("long").alias("number")).groupBy(
        F.shiftright("number", 6).alias("word")
    )
    words = grouped.agg(
        F.expr(f"bit_or({bit_mask_sql('number')}) AS bits"),
        F.count("*").alias("row_count"),
    )
    return words.withColumn("_page", F.shiftright("word", 6))


def build_bitmap_pages(words: DataFrame) -> DataFrame:
    """Group the output of ``build_bitmap_words`` into one row per ``_page``, with a dense array of 64 ``_words``."""
    pages = words.groupBy("_page").agg(
        F.expr("map_from_entries(collect_list(struct(word & 63, bits))) AS words")
    )
    return pages.selectExpr(
        "_page",
        "transform(sequence(0L, 63L), at -> nvl(try_element_at(words, at), 0L)) AS _words",
    )


def join_bitmap_pages(
    rows: DataFrame, pages: DataFrame, position_col: str
) -> DataFrame:
    """Broadcast join each row to the page containing its bit position. Page columns are null if there is no match."""
    return rows.join(
        F.broadcast(pages), F.shiftright(position_col, 12) == F.col("_page"), "left"
    )


def word_index_sql(position_col: str) -> str:
    """Return SQL for the index, within its page, of the word containing a bit position."""
    return f"int(shiftright({position_col}, 6) & 63)"


def bit_mask_sql(position_col: str) -> str:
    """Return SQL for the mask that selects a bit position within its word."""
    return f"shiftleft(1L, int({position_col} & 63))"


class BitmapFilter:
    """A single-hash Bloom filter built from a one-column DataFrame of hashes and stored in a new ``folder``.

    The input is scanned twice. There are no false negatives. The false positive rate is about 3%, and
    rises once the bitmap reaches ``MAX_PAGES``.
    """

    def __init__(self, hashes: DataFrame, folder: str):
        hash_df = hashes.toDF("hash")
        self._bits = min(
            _FILTER_BITS_PER_HASH * hash_df.count() + _PAGE_BITS, MAX_PAGES * _PAGE_BITS
        )
        self._pages = materialize(
            build_bitmap_pages(build_bitmap_words(hash_df, F.pmod("hash", self._bits))),
            f"{folder}/pages",
        )

    def mark(self, rows: DataFrame, hash_expr: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true if the row's hash may be in the set."""
        joined = join_bitmap_pages(
            rows.withColumn("_bit", F.pmod(hash_expr, self._bits)), self._pages, "_bit"
        )
        might_contain = F.expr(
            f"(nvl(_words[{word_index_sql('_bit')}], 0L) & {bit_mask_sql('_bit')}) != 0"
        )
        return joined.withColumn(name, might_contain).drop("_bit", *self._pages.columns)

    def catch(self, rows: DataFrame, hash_expr: Column) -> DataFrame:
        """Return the rows whose hash may be in the set."""
        return self.mark(rows, hash_expr, "_caught").filter("_caught").drop("_caught")
