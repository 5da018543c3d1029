"""Walk JSON text keeping member order and numbers exactly as written.

Spark's own JSON types either need a schema (from_json) or normalise numbers and sort object keys
(variant). Path flattening must name leaves in written order and report numbers as written, so
these few small functions run over Arrow batches, one document at a time, on the executors; Spark
still partitions, shuffles and aggregates the rows they produce.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Num(str):
    """A JSON number, kept as its literal text."""


class Obj(list):
    """A JSON object as its (key, value) members in written order."""


def _reject(token):
    raise ValueError(f"not JSON: {token}")


def parse(text: str):
    """Strict parse; objects become Obj, numbers Num. Raises on invalid JSON or trailing data."""
    return json.loads(text, parse_int=Num, parse_float=Num, parse_constant=_reject, object_pairs_hook=Obj)


def scalar_text(v):
    """Leaf value as text: strings as they are, numbers and booleans as written, null as None."""
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    return str(v)


def compact(v) -> str:
    """Compact JSON text of a value with numbers as written."""
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, Num):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def leaves(v, path=(), exclude=frozenset()):
    """(path, value) for every scalar leaf; excluded keys are skipped at any depth; empty objects
    and arrays give nothing; array positions are 0-based path parts."""
    if isinstance(v, Obj):
        for k, x in v:
            if k not in exclude:
                yield from leaves(x, path + (k,), exclude)
    elif isinstance(v, list):
        for i, x in enumerate(v):
            yield from leaves(x, path + (str(i),), exclude)
    else:
        yield path, scalar_text(v)


def named_leaves(v):
    """Members named by their own last key, walked in written order: scalars and whole arrays;
    objects are descended into. A later name replaces an earlier one."""
    out = {}

    def walk(o):
        for k, x in o:
            if isinstance(x, Obj):
                walk(x)
            elif isinstance(x, list):
                out.pop(k, None)
                out[k] = compact(x)
            else:
                out.pop(k, None)
                out[k] = scalar_text(x)

    if isinstance(v, Obj):
        walk(v)
    return list(out.items())


def _safe(text):
    try:
        return parse(text)
    except (ValueError, TypeError):
        return _INVALID


_INVALID = object()
#: Documents walked before their rows go back to Spark, so a task's memory does not grow with its number of documents.
DOCUMENTS_AT_ONCE = 200


def _document_paths(text: str, exclude: frozenset) -> list[tuple]:
    """(name, value) for every leaf of a document."""
    doc = _safe(text)
    merged = {}
    for path, value in leaves(doc, (), exclude) if doc is not _INVALID else ():
        key = "_".join(path)
        merged.pop(key, None)
        merged[key] = value
    return list(merged.items())


def _item_rows(text: str, members) -> list[tuple]:
    """(item, name, value) for every member that `members` finds in each object under the document's `items`."""
    doc = _safe(text)
    # Of a repeated member name the last one counts.
    items = dict(doc).get("items") if isinstance(doc, Obj) else None
    if not isinstance(items, Obj):
        return []
    return [(item, name, value) for item, x in dict(items).items() if isinstance(x, Obj) for name, value in members(x)]


def _attributes(item: Obj):
    return {".".join(path): value for path, value in leaves(item)}.items()


def walked(batches, walk, names: list[str]):
    """Record batches of `(key, *row)` for each row that `walk` finds in the texts of `(key, text)` batches, a part at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            keys, texts = (column.to_pylist() for column in batch.slice(start, DOCUMENTS_AT_ONCE).columns)
            rows = [(key, *row) for key, text in zip(keys, texts) for row in walk(text)]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(len(names))], names)


def _expand(documents: DataFrame, walk, columns: list[str]) -> DataFrame:
    """A row for each tuple of texts that `walk` finds in a document; `documents` holds a key and the text."""
    names = [documents.columns[0], *columns]
    return documents.mapInArrow(lambda batches: walked(batches, walk, names), ", ".join(f"{name} string" for name in names))


def document_paths(documents: DataFrame, exclude=()) -> DataFrame:
    """(key, name, value): leaf paths joined with '_' (later duplicates win); no rows for an invalid document."""
    skipped = frozenset(exclude)
    return _expand(documents, lambda text: _document_paths(text, skipped), ["name", "value"])


def item_attributes(documents: DataFrame) -> DataFrame:
    """(key, item, name, value): leaf paths joined with '.' below each item object of the document."""
    return _expand(documents, lambda text: _item_rows(text, _attributes), ["item", "name", "value"])


def item_named_leaves(documents: DataFrame) -> DataFrame:
    """(key, item, name, value): leaves and arrays of each item object, named by their last key."""
    return _expand(documents, lambda text: _item_rows(text, named_leaves), ["item", "name", "value"])
