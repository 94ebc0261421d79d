"""Column expressions for transcript paths, lines and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: one or more letters, digits or underscores, optionally followed
# by groups of an apostrophe (ASCII ' or right single quotation mark U+2019) and
# more such characters. "i'm" stays whole; "3.5" gives 3 and 5; "e-mail" gives e
# and mail; emoji and punctuation give nothing.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:['’][\p{L}\p{N}_]+)*"

# File name suffix that marks a delivered file as a transcript (case-sensitive).
TRANSCRIPT_SUFFIX = ".txt"


def is_transcript_path(path: Column) -> Column:
    """True when the delivered file is a transcript (ends with lower-case '.txt')."""
    return path.endswith(TRANSCRIPT_SUFFIX)


def vlog_id_from_path(path: Column) -> Column:
    """Vlog id: the file name after the last '/', minus its '.txt' suffix; null otherwise."""
    name = F.substring_index(path, "/", -1)
    stem = name.substr(F.lit(1), F.char_length(name) - len(TRANSCRIPT_SUFFIX))
    return F.when(is_transcript_path(path), stem)


def strip_trailing_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the end of a line, nothing else."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(
        line
    )


def word_tokens(text: Column) -> Column:
    """Array of lower-case word tokens of ``text``, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


# Word-break classes of Unicode's text segmentation (UAX #29), as insides of character classes.
# Marks and format characters belong to what stands before them; a zero-width space does not.
_EXTEND = r"[\p{M}\p{Cf}\uFF9E\uFF9F&&[^\u200B]]"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70&&[^\p{M}]]"
# Signs that count as letters, though Unicode's general category calls them symbols or punctuation.
_LETTER_SIGNS = (
    r"\u00B8\u02C2-\u02C5\u02D2-\u02D7\u02DE\u02DF\u02E5-\u02EB\u02ED\u02EF-\u02FF"
    r"\u055A-\u055C\u055E\u058A\u05F3\uA708-\uA716\uA720\uA721\uA789\uA78A\uAB5B"
)
# Letters of scripts that write words without spaces stand alone.
_LETTER = (
    rf"[\p{{IsAlphabetic}}{_LETTER_SIGNS}"
    r"&&[^\p{M}\p{Nd}\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\u30FC\uFF70\uFF9E\uFF9F"
    r"\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}]]"
)
_DIGIT = r"[\p{Nd}\u066B]"
_JOINER = r"[\p{Pc}\u202F]"
# What joins two letters, two digits, or both.
_IN_BOTH = r".'‘’․﹒＇．"
_IN_WORDS = rf"[{_IN_BOTH}:·\u0387\u055F\u05F4‧︓﹕：]"
_IN_NUMBERS = rf"[{_IN_BOTH},;\u037E\u0589\u060C\u060D\u066C\u07F8⁄︐︔﹐﹔，；]"


def _unicode_word_pattern() -> str:
    def run(of: str) -> str:
        return rf"{of}[{of}{_EXTEND}]*+"

    # Hebrew writes abbreviations and numbers with quotation marks.
    hebrew = r"(?<=\p{IsHebrew})(?:'|\"(?=\p{IsHebrew}))"
    letters = rf"{run(_LETTER)}(?:{_IN_WORDS}{_EXTEND}*+(?={_LETTER})|{hebrew}{_EXTEND}*+)?+"
    digits = rf"{run(_DIGIT)}(?:{_IN_NUMBERS}{_EXTEND}*+(?={_DIGIT}))?+"
    part = rf"(?:(?:{letters}|{digits})++|{run(_KATAKANA)})"
    joined = rf"(?:{run(_JOINER)})"
    return rf"{joined}?+{part}(?:{joined}{part})*+{joined}?+|[\p{{L}}\p{{N}}]{_EXTEND}*+"


UNICODE_WORD_PATTERN = _unicode_word_pattern()

# Most lines hold nothing but ASCII, Western European letters and common typographic signs. For
# them, this much faster pattern finds the same words.
COMMON_TEXT = r"^[\x00-\x7Fß-öø-ÿ\u00A0‘’“”–—…]*+$"
_COMMON_PART = r"(?:[a-zß-öø-ÿ]++(?:[.'‘’:](?=[a-zß-öø-ÿ]))?+|[0-9]++(?:[.'‘’,;](?=[0-9]))?+)++"
COMMON_WORD_PATTERN = rf"_*+{_COMMON_PART}(?:_++{_COMMON_PART})*+_*+"


def unicode_word_tokens(text: Column) -> Column:
    """Lower-case words of each text by Unicode default word boundaries (UAX #29).

    Segments between word boundaries are kept when they contain a letter or a
    digit, so "3.5", "1,000" and "u.s.a" stay whole and punctuation, spaces and
    emoji are dropped.
    """
    lower = F.lower(text)
    words = F.regexp_extract_all(lower, F.lit(UNICODE_WORD_PATTERN), 0)
    return F.when(
        lower.rlike(COMMON_TEXT), F.regexp_extract_all(lower, F.lit(COMMON_WORD_PATTERN), 0)
    ).otherwise(F.filter(words, lambda word: word.rlike(r"[\p{L}\p{N}]")))
