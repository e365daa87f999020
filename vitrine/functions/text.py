"""Text normalisation: Unicode trimming, 'nan' for missing, word title case."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# A maximal run of letters of any script, or a maximal run of anything else.
_LETTER_RUNS = "\\p{L}+|\\P{L}+"

# Plain words that are in title case already, as most are.
_TITLE_CASED = "^[A-Z][a-z]*([ -][A-Z][a-z]*)*\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``btrim`` with an explicit character set runs in generated code; plain
    ``trim`` would remove spaces only.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def text_or_nan(c: str | Column) -> Column:
    """Trimmed text, or the literal text 'nan' for a missing value."""
    return F.coalesce(strip_space(c), F.lit("nan"))


def title_case_words(c: str | Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Plain ``initcap`` only starts words after spaces, so 'CENTRO-OESTE' would
    become 'Centro-oeste'.  Splitting into letter and non-letter runs first
    gives 'Centro-Oeste'.  Text that needs no change is not split.
    """
    text = _col(c)
    runs = F.regexp_extract_all(text, F.lit(_LETTER_RUNS), 0)
    return F.when(text.rlike(_TITLE_CASED), text).otherwise(F.array_join(F.transform(runs, F.initcap), ""))


@cache
def _plain_letters() -> tuple[str, str]:
    """Every character that is one ASCII letter with accents or in another form, and those letters."""
    pairs = []
    for c in map(chr, range(0x80, 0x10000)):
        base = "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x))
        if len(base) == 1 and base.isascii() and base.isalpha():
            pairs.append((c, base))
    return "".join(c for c, _ in pairs), "".join(base for _, base in pairs)


def fold_text(c: str | Column) -> Column:
    """Lower-case text without accents: texts that differ only in case, accents or Unicode form become equal."""
    return F.lower(F.regexp_replace(F.translate(_col(c), *_plain_letters()), "\\p{M}+", ""))


def known_spelling(c: str | Column, spellings: Sequence[str]) -> Column:
    """The listed spelling that the text equals but for case, accents or Unicode form, else the text itself.

    Folding is by far the dearest step, so text that is spelled right is left alone and other text is folded once.
    """
    text = _col(c)
    listed = lambda folded: F.coalesce(*[F.when(folded == fold_text(F.lit(s)), F.lit(s)) for s in spellings])
    found = F.transform(F.array(fold_text(text)), listed)[0]  # an array of one, whose item is worked out once
    return F.when(text.isin(list(spellings)), text).otherwise(F.coalesce(found, text))
