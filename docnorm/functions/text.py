"""Normalized keys for plates, tags and free text, as built-in Spark expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plate_key(c: Column | str) -> Column:
    """Plate with all white space removed and upper-cased (``'abc 123'`` -> ``'ABC123'``)."""
    return F.upper(F.regexp_replace(_col(c), r"(?U)\s+", ""))


def tag_key(c: Column | str) -> Column:
    """Tag (EPC/TID) trimmed of surrounding white space and upper-cased; blank gives null."""
    trimmed = F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case (codes such as categories or directions)."""
    return F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus combining marks.

    Derived from the Unicode database rather than written out.  Hangul syllables, which
    decompose into several letters by rule, are left to ``_hangul_letters``.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x110000):
        if 0xAC00 <= cp <= 0xD7A3 or 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        base = [c for c in nfd if not unicodedata.category(c).startswith("M")]
        if nfd != ch and len(base) == 1:
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


def _hangul_letters(c: Column) -> Column:
    """Each Hangul syllable as its two or three letters: 19 x 21 x 28 syllables follow each other by rule."""
    letter = lambda first, n, i: F.get(F.array(*(F.lit(chr(first + k)) for k in range(n))), i.cast("int"))

    def split(ch: Column) -> Column:
        at = F.ascii(ch) - 0xAC00
        last = F.when(at % 28 > 0, letter(0x11A8, 27, at % 28 - 1)).otherwise("")
        letters = F.concat(letter(0x1100, 19, F.floor(at / 588)), letter(0x1161, 21, F.floor(at % 588 / 28)), last)
        return F.when(ch.between("\uac00", "\ud7a3"), letters).otherwise(ch)

    return F.when(c.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(c, "(?!^)"), split), "")).otherwise(c)


def fold_text(c: Column | str) -> Column:
    """Unicode NFD, combining marks dropped, lower-cased, trimmed, white-space runs collapsed.

    ``'  Tag  NO Válido '`` and ``'tag no valido'`` give the same text.  Precomposed
    letters are mapped to their base letter with ``translate`` and stray combining
    marks are removed with ``\\p{M}``, all inside the JVM.
    """
    src, dst = _accent_table()
    base = F.regexp_replace(_hangul_letters(F.translate(_col(c), src, dst)), r"\p{M}+", "")
    collapsed = F.regexp_replace(F.lower(base), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
