"""Fill-in-the-middle samples: a text is cut at two places and its middle moved to the end.

Cuts fall between units: a run of letters, or any other single character. Which unit a cut
follows is drawn from the document's id; where that is in the text is looked up in an
indexable skip list. Its lowest lane has one node for every unit, and each lane above one for
every few nodes below; a node carries the units and the characters that its link passes over.
Going down from the top lane and adding up those widths leads to the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import flat_bytes, slices

#: What comes before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True


def unit_widths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(characters of each unit, first unit of each text and the end) of a flat byte array."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    character = (data & 0xC0) != 0x80
    starts = character.copy()
    letter = LETTER[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(starts)
    return np.add.reduceat(character, at, dtype=np.int32), np.searchsorted(at, offsets)


class SkipList:
    """Units in order, each with a number of characters, found by their rank."""

    REACH = 16  # nodes that a link of the next lane passes over

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.broadcast_to(np.int32(1), len(widths)), widths)]
        while len(self.lanes[-1][0]) > self.REACH:
            starts = np.arange(0, len(self.lanes[-1][0]), self.REACH)
            self.lanes.append(tuple(np.add.reduceat(lane, starts, dtype=np.int64) for lane in self.lanes[-1]))

    def characters_before(self, ranks: np.ndarray) -> np.ndarray:
        """How many characters lie before the unit of each rank, for all ranks side by side."""
        left, passed = ranks.astype(np.int64), np.zeros(len(ranks), np.int64)
        node = np.zeros(len(ranks), np.int64)
        for units, characters in reversed(self.lanes):
            node *= self.REACH
            moving = np.flatnonzero(node < len(units))
            while len(moving):
                moving = moving[units[node[moving]] <= left[moving]]
                left[moving] -= units[node[moving]]
                passed[moving] += characters[node[moving]]
                node[moving] += 1
                moving = moving[node[moving] < len(units)]
        return passed


def _rearrange(plain_from: int, suffix_first_below: int, markers: tuple[str, str, str]):
    before, after, middle = markers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                widths, first = unit_widths(*flat_bytes(rows.column("text")))
                n = np.diff(first)
                cuts = np.sort([rows.column(c).to_numpy() % (n + 1) for c in ("h1", "h2")], axis=0)
                units = SkipList(widths)
                start, one, two = (units.characters_before(first[:-1] + cut) for cut in (0, *cuts))
                texts, forms, outputs = rows.column("text").to_pylist(), [], []
                for text, x, y, h3, h4 in zip(texts, (one - start).tolist(), (two - start).tolist(),
                                              *(rows.column(c).to_pylist() for c in ("h3", "h4"))):
                    if not text or h3 % 100 >= plain_from or any(m in text for m in markers):
                        forms.append("plain")
                        outputs.append(text)
                    elif h4 % 100 < suffix_first_below:
                        forms.append("spm")
                        outputs.append("".join((after, text[y:], before, text[:x], middle, text[x:y])))
                    else:
                        forms.append("psm")
                        outputs.append("".join((before, text[:x], after, text[y:], middle, text[x:y])))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(n), pa.array(forms), pa.array(one - start, mask=plain),
                     pa.array(two - one, mask=plain), pa.array(outputs, pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def fill_in_middle(texts: DataFrame, id_col: str, text_col: str, seed: int = 1, plain_from: int = 90,
                   suffix_first_below: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """[id_col, n, form, prefix_chars, middle_chars, output] for every row of ``texts``.

    ``n`` is the number of units. Both cuts, whether the text stays as it is (``plain``) and
    whether the suffix comes first (``spm``, else ``psm``) are drawn from a digest of ``seed``
    and the id: a share of 100 - ``plain_from`` in a hundred stays plain, and of the others
    ``suffix_first_below`` in a hundred begin with the suffix. Texts that hold a marker stay
    plain, so :func:`restored` always gets the text back.

    NULL counts as empty, and empty texts stay plain; plain texts have no ``prefix_chars`` and
    ``middle_chars``. A NULL id counts as ''. Repeated rows give equal samples. Other columns
    are not read; an empty table gives an empty result. Nothing is shuffled.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]
    source = texts.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                          digest.alias("digest")).select("id", "text", *draws)
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        _rearrange(plain_from, suffix_first_below, markers),
        f"id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    ).withColumnRenamed("id", id_col)


def restored(output: str, form: str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that a sample was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    prefix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))
