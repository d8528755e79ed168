"""Rearrange documents so that a model learns to fill in a missing middle.

A text is a run of units, single characters unless told otherwise. One match of the
repeated unit keeps where each repetition ended, which gives the number of units and
both places to cut. The parts then follow each other with markers between them, the
middle last, so that a model reads both ends before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import slices
from snapkeep.tables import read

#: Marks the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A match keeps about 100 bytes a unit, so longer texts are matched in parts of so many units.
UNITS_AT_ONCE = 500_000
_ROWS = "id string, n long, form string, prefix_chars long, middle_chars long, output string"


def unit_ends(unit: str = ".") -> Callable[[str], list[int] | None]:
    """A function that gives where each unit of a text ends, or None if units can't cover it.

    ``unit`` is a pattern of the regex library, in which a dot also matches line
    breaks. Units are taken from left to right, each as the pattern first matches.
    """
    whole = regex.compile(f"((?>{unit}))*+", regex.DOTALL)
    part = regex.compile(f"((?>{unit})){{1,{UNITS_AT_ONCE}}}+", regex.DOTALL)

    def ends(text: str) -> list[int] | None:
        if len(text) <= UNITS_AT_ONCE:
            match = whole.fullmatch(text)
            return match and match.ends(1)
        found, at = [], 0
        while at < len(text):
            match = part.match(text, at)
            if not match or match.end() == at:
                return None
            found += match.ends(1)
            at = match.end()
        return found

    return ends


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Refuse markers of which a new one could arise where a text and a marker meet."""
    for a, b in product(markers, repeat=2):
        if not a or (a != b and a in b) or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
            raise ValueError(f"markers must not overlap: {a!r} and {b!r}")


def fill_in_middle(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    unit: str = ".",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Each text with its middle moved to the end.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``. Form ``psm`` is prefix, suffix, middle; ``spm`` begins with the
    suffix, in ``suffix_first_percent`` of the rearranged texts; ``plain`` is the text
    as it was, in ``plain_percent`` of all, and for empty texts, texts that hold a
    marker and texts that units don't cover (these count 0 units). Choices and cuts
    follow from ``seed`` and the id alone, so repeated rows get equal results. NULL
    texts count as empty, a NULL id as an id without characters; other columns are
    not returned.
    """
    _check_markers(markers)
    key = F.col(doc_id).cast("string")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    before_prefix, before_suffix, before_middle = markers

    def rearrange(batches):
        ends_of = unit_ends(unit)
        for batch in slices(batches):
            out = []
            for whole, (h1, h2, h3, h4) in zip(batch.column("text").to_pylist(), batch.column("draws").to_pylist()):
                ends = ends_of(whole)
                n = len(ends or ())
                if not n or h3 % 100 >= 100 - plain_percent or any(m in whole for m in markers):
                    out.append((n, "plain", None, None, whole))
                    continue
                first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
                a, b = (ends[k - 1] if k else 0 for k in (first, last))
                prefix, suffix = before_prefix + whole[:a], before_suffix + whole[b:]
                suffix_first = h4 % 100 < suffix_first_percent
                output = (suffix + prefix if suffix_first else prefix + suffix) + before_middle + whole[a:b]
                out.append((n, "spm" if suffix_first else "psm", a, b - a, output))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [batch.column("id"), *(pa.array(c, t) for c, t in zip(zip(*out), types))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    source = documents.select(key.alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), draws.alias("draws"))
    moved = source.mapInArrow(rearrange, _ROWS)
    return moved.withColumn("id", F.col("id").cast(documents.schema[doc_id].dataType)).withColumnRenamed("id", doc_id)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    parts = F.split(output, "|".join(re.escape(m) for m in markers))
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", prefix_first).otherwise(suffix_first)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut by characters and rearranged, with digests of the output and of the text restored from it."""
    moved = fill_in_middle(read(spark, folder, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )
