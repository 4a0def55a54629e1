"""Token counts of documents in flat token files.

A flat file is nothing but token ids of a fixed width, one document after another, each ended by a
separator id. It has no index. To find the documents, Spark splits the files, and each task searches its blocks
of bytes for separators. A block doesn't know how many bytes come before it, and so not where a token begins.
A prefix scan over the sizes of all blocks tells it; another one carries the last separator and the number of documents forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from semlake.llm.intermediate import written

#: Spark leaves these bytes out where a text file begins with them.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
BLOCKS = ("path string, begin long, part int, file_size long, size long, head binary, tail binary, "
          "matches array<long>, counts array<long>, lasts array<long>")


def write_token_files(tokens: DataFrame, folder: str, separator: int, width: int = 2) -> None:
    """Write the one binary column of ``tokens`` as flat files, each value a document's packed ids.

    The ids are little-endian and ``width`` bytes wide. Null values are left out.
    """
    ids = tokens.select(F.col(tokens.columns[0]).cast("string").alias("value")).filter("value is not null")
    # The text format writes a value's bytes as they are, and then the line separator.
    end = separator.to_bytes(width, "little").decode("latin-1")
    ids.write.option("encoding", "ISO-8859-1").option("lineSep", end).text(folder)


def _scan(separator: bytes, cut: bytes):
    """Blocks of the files, from pieces that ended in ``cut``, and where each holds the separator's bytes.

    ``counts`` and ``lasts`` are the number of these places and the last of them, for each remainder by the width of a token.
    """
    width = len(separator)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = 0
        for pieces in batches:
            for (path, begin, file_size), own in pieces.groupby(["path", "begin", "file_size"], sort=False)["value"]:
                if file_size % width:
                    raise ValueError(f"{path} ends within a token")
                block = cut.join([*own, b""])
                data = np.frombuffer(block, np.uint8)
                found = np.ones(max(0, len(data) - width + 1), bool)
                for i, byte in enumerate(separator):
                    found &= data[i:i + len(found)] == byte
                matches = np.flatnonzero(found)
                by_place = [matches[matches % width == place] for place in range(width)]
                yield pd.DataFrame({
                    "path": [path], "begin": begin, "part": part, "file_size": file_size, "size": len(block),
                    "head": [block[:width - 1]], "tail": [block[-width + 1:] if width > 1 else b""], "matches": [matches],
                    "counts": [[len(m) for m in by_place]], "lasts": [[m[-1] if len(m) else None for m in by_place]]})
                part += 1

    return scan


def document_token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """One row per document of the flat token files in ``folder``, which may have any size.

    Returned are ``file``, ``position`` (the document's number in its file, from 0), ``first_token`` (where it
    begins) and ``n_tokens`` without the separator. Two separators in a row enclose an empty document. What
    follows the last separator is a document too, if it has tokens. Empty files have none. A file that ends
    within a token is an error.
    """
    wanted = separator.to_bytes(width, "little")
    # Any byte can cut files into pieces. The low byte of an id is the most varied, and each document has the separator's.
    cut = bytes([wanted[0] or 0x7F])
    pieces = (spark.read.option("encoding", "ISO-8859-1").option("lineSep", cut.decode("latin-1")).text(folder)
              .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("begin"),
                      F.col("_metadata.file_size").alias("file_size"), F.col("value").cast("binary").alias("value")))
    blocks = written(pieces.mapInPandas(_scan(wanted, cut), BLOCKS), "token_blocks")

    whole_file = Window.partitionBy("path")
    in_order = whole_file.orderBy("begin", "part")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marked = F.sum("size").over(whole_file) < F.col("file_size")
    mark = F.when(marked, F.lit(BYTE_ORDER_MARK)).otherwise(F.lit(b""))
    tails = [F.coalesce(F.lag("tail", back).over(in_order), F.lit(b"")) for back in range(width - 1, 0, -1)]
    placed = blocks.drop("matches").select(
        "*", (F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length(mark)).alias("offset"),
        F.concat(mark, *tails).alias("earlier_bytes"), F.row_number().over(in_order).alias("number"),
        F.lead("size").over(in_order).isNull().alias("is_last"), marked.alias("marked"))

    # A token may begin in an earlier block, or in the mark that Spark left out.
    over = F.col("offset") % width
    rest = (width - over).cast("int")
    crossing = F.concat(F.expr(f"substring(earlier_bytes, length(earlier_bytes) - offset % {width} + 1)"),
                        F.substring("head", F.lit(1), rest))
    crosses = (over > 0) & (F.col("size") >= rest) & (crossing == F.lit(wanted))
    in_mark = F.col("marked") & (F.col("number") == 1) & F.lit(BYTE_ORDER_MARK[:width] == wanted)
    token = lambda place: F.floor((F.col("offset") + place) / width).cast("long")
    place = F.pmod(-F.col("offset"), F.lit(width)).cast("int")
    extra = F.array_compact(F.array(F.when(in_mark, F.lit(0).cast("long")), F.when(crosses, token(F.lit(0)))))
    counted = placed.select("path", "begin", "part", "file_size", "offset", "is_last", extra.alias("extra"),
                            (F.get("counts", place) + F.size(extra)).alias("n"),
                            F.coalesce(token(F.get("lasts", place)), F.array_max(extra)).alias("last"))
    begun = lambda rows: F.coalesce(F.max("last").over(rows), F.lit(-1)) + 1
    tokens = F.floor(F.col("file_size") / width).cast("long")
    stitched = counted.select("path", "begin", "part", "offset", "extra", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                              begun(before).alias("begun"), F.when(F.col("is_last") & (begun(in_order) < tokens), tokens).alias("open_end"))

    inside = F.filter("matches", lambda at: (F.col("offset") + at) % width == 0)
    ends = F.concat("extra", F.transform(inside, token), F.array_compact(F.array("open_end")))
    joined = blocks.select("path", "begin", "part", "matches").join(stitched, ["path", "begin", "part"]).withColumn("ends", ends)
    starts = F.concat(F.array("begun"), F.transform("ends", lambda end: end + 1))
    found = F.zip_with("ends", F.slice(starts, 1, F.size("ends")), lambda end, start: F.struct(
        start.alias("first_token"), (end - start).alias("n_tokens")))
    return joined.select("path", "earlier", F.posexplode(found).alias("n", "document")).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("earlier") + F.col("n")).alias("position"), "document.*")
