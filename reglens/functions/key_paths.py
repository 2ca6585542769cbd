"""Leaf key paths of JSON documents, for schema discovery and field coverage.

Walking a document of any depth needs recursion, which Spark SQL cannot
express per row, so the walk is a small function on Arrow batches; Spark does
the distribution, the sorting and every aggregation around it.

Rules: keys join with ``.``; a scalar or null gives its path; an empty object
gives its own path; an empty list or a list of scalars gives ``path[]``;
objects inside a list give ``path[].<inner>``; an empty object inside a list
adds nothing, and a key whose list yields nothing at any depth is reported
itself.  A top-level scalar or ``{}`` gives no paths.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the tasks, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH = 10_000


def _walk(value, path: str, out: set) -> None:
    if isinstance(value, dict):
        if not value:
            if path:
                out.add(path)
            return
        for key, inner in value.items():
            _walk(inner, f"{path}.{key}" if path else key, out)
    elif isinstance(value, list):
        if not value:
            out.add(path + "[]")
            return
        found: set = set()
        for item in value:
            if isinstance(item, dict):
                for key, inner in item.items():
                    _walk(inner, f"{path}[].{key}", found)
            elif isinstance(item, list):
                _walk(item, path + "[]", found)
            else:
                found.add(path + "[]")
        if found:
            out |= found
        elif path and not path.endswith("[]"):
            out.add(path)
    elif path:
        out.add(path)


def leaf_paths(text: str | None) -> list[str] | None:
    """Distinct leaf paths of one JSON text, sorted; NULL for NULL or malformed text."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    out: set = set()
    if isinstance(doc, (dict, list)):
        _walk(doc, "", out)
    return sorted(out)


def paths_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(org_id, path)`` for the distinct paths of all documents of each key, from rows ``(org_id, raw)`` sorted by key."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    keys, paths = [], []
    for key, documents in groupby(rows, itemgetter(0)):
        found = sorted({path for _, text in documents for path in leaf_paths(text) or ()})
        keys += [key] * len(found)
        paths += found
        if len(keys) >= _BATCH:
            yield _key_rows(keys, paths)
            keys, paths = [], []
    yield _key_rows(keys, paths)


def _key_rows(keys: list[str | None], paths: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(paths, pa.string())], ["org_id", "path"])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _leaf_paths_udf(texts: pd.Series) -> pd.Series:
    return texts.map(leaf_paths)


def json_key_paths(text: Column) -> Column:
    """``array<string>`` of the distinct leaf paths of a JSON text column."""
    return _leaf_paths_udf(text)
