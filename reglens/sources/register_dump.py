"""Read a bulk register dump as one raw JSON document per row, without schema inference.

Dumps come as JSON Lines or as one top-level JSON array, plain or gzip; the
first character of a file tells which.  Spark reads all files, so they may lie in
any store that it knows, and splits plain ones.  An array comes in short pieces
that end at a brace.  One task joins those of a file as a stream and cuts the
elements out of the text, which stays as it was.  A file that is truncated or
malformed fails the job that reads it.
"""

from __future__ import annotations

import io
import json
import re
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglens.operators.responses import is_valid_json

# Ship this module's code with the tasks, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 1 << 20
_BATCH = 10_000
_BLANKS = " \t\r\n"
_SPACE = re.compile(f"[{_BLANKS}]*")
#: The longest piece of a JSON token that a chunk's end can leave undecided, strings aside.
_TOKEN = 16


class _Joined(io.TextIOBase):
    """A text as a stream, from the pieces between its opening braces."""

    def __init__(self, pieces: Iterator[str]):
        self._pieces, self._brace = pieces, ""

    def read(self, size: int) -> str:
        parts, length = [], 0
        while length < size and (piece := next(self._pieces, None)) is not None:
            parts += self._brace, piece
            length += len(self._brace) + len(piece)
            self._brace = "{"
        return "".join(parts)


def _element_end(decoder: json.JSONDecoder, text: str, start: int) -> int | None:
    """Where the element at ``start`` ends, or None if the text stops before that."""
    try:
        return decoder.raw_decode(text, start)[1]
    except json.JSONDecodeError as error:
        if error.pos < len(text) - _TOKEN and not error.msg.startswith("Unterminated string"):
            raise
        return None


def array_elements(stream: io.TextIOBase) -> Iterator[str]:
    """Yield the text of each element of a top-level JSON array, holding little more than one element."""
    decoder = json.JSONDecoder()
    text, at, allowed = "", 0, "["
    while True:
        at = _SPACE.match(text, at).end()
        if at == len(text):
            text, at = stream.read(_CHUNK), 0
            if not text:
                break
        elif text[at] in allowed:
            allowed = {"[": "]*", ",": "*", "]": ""}[text[at]]
            at += 1
        elif "*" in allowed:
            end = _element_end(decoder, text, at)
            if end is None or end == len(text):
                more = stream.read(_CHUNK)
                if more:
                    text, at = text[at:] + more, 0
                    continue
            if end is None:
                break
            yield text[at:end]
            at, allowed = end, ",]"
        else:
            raise ValueError(f"malformed JSON array: {text[at]!r} is out of place")
    if allowed:
        raise ValueError("truncated JSON array")


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in zip(batch["source_file"], batch["value"]))
    for path, pieces in groupby(rows, itemgetter(0)):
        documents = []
        for document in array_elements(_Joined(piece for _, piece in pieces)):
            documents.append(document)
            if len(documents) == _BATCH:
                yield pd.DataFrame({"raw": documents, "source_file": path})
                documents = []
        yield pd.DataFrame({"raw": documents, "source_file": path}, dtype="object")


def _array_files(pieces: DataFrame) -> list[str]:
    """The files that hold an array, from all files cut at closing braces.

    What follows an array's last bracket is an error, also a lone opening brace,
    which is lost where the text is cut at these.
    """
    text = F.trim("value", F.lit(_BLANKS))
    # A block of a file is read by one task from start to end.
    ends = pieces.where(text != "").groupBy("source_file", "start").agg(
        F.first(F.ascii(text)).alias("first"), F.last(F.ascii(F.right(text, F.lit(1)))).alias("last"))
    arrays = []
    for path, blocks in groupby(sorted(ends.collect()), itemgetter("source_file")):
        blocks = list(blocks)
        if blocks[0]["first"] == ord("["):
            if blocks[-1]["last"] != ord("]"):
                raise ValueError(f"truncated or malformed JSON array in {path}")
            arrays.append(path)
    return arrays


def read_json_records(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per JSON document of the dump files under ``path``: (raw, source_file).

    Only files whose name matches ``pattern`` are read.  Their names and layouts
    pass through the driver, as in any file listing, but never their text.
    """
    def cut_at(separator: str) -> DataFrame:
        files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
        return files.option("lineSep", separator).text(path).select(
            "value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("start"))

    arrays = _array_files(cut_at("}"))
    lines = cut_at("\n").where(~F.col("source_file").isin(arrays) & (F.trim("value", F.lit(_BLANKS)) != ""))
    broken = F.raise_error(F.concat(F.lit("malformed JSON line in "), "source_file"))
    records = lines.select(F.when(is_valid_json(F.col("value")), F.col("value")).otherwise(broken).alias("raw"), "source_file")
    zipped = [file for file in arrays if file.endswith(".gz")]
    plain = [file for file in arrays if not file.endswith(".gz")]
    if zipped:
        whole = cut_at("{").where(F.col("source_file").isin(zipped))
        records = records.unionByName(whole.mapInPandas(_elements, "raw string, source_file string"))
    if plain:
        blocks = cut_at("{").where(F.col("source_file").isin(plain)).withColumn("number", F.monotonically_increasing_id())
        joined = blocks.repartition("source_file").sortWithinPartitions("source_file", "start", "number")
        records = records.unionByName(joined.mapInPandas(_elements, "raw string, source_file string"))
    return records
