"""Text column expressions: normalisation, state sets, quote references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 Brazilian federative units (state codes).
BRAZIL_STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)
# The states of the north-east region, which a rule can name as a whole.
NORTHEAST_STATES = ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE")

# Upper-case Latin letters with diacritics and the ASCII letters they fold to (same positions).
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
FOLDED = "AAAAAACEEEEIIIINOOOOOUUUUY"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, fold_accents: bool = False) -> Column:
    """NULL as '', trimmed, upper-cased, inner white space collapsed to one space.

    With `fold_accents`, accented Latin letters become their ASCII base letter and any other
    non-ASCII character is dropped, as an NFKD fold to ASCII would do.
    """
    txt = F.upper(F.coalesce(_col(c), F.lit("")))
    if fold_accents:
        txt = F.regexp_replace(F.translate(txt, ACCENTED, FOLDED), r"[^\x00-\x7F]", "")
    txt = F.regexp_replace(txt, r"\s+", " ")
    return F.regexp_replace(txt, r"^ | $", "")


def region_states(region: Column | str) -> Column:
    """A region text as a sorted array of state codes.

    Blank gives an empty array; text containing TODAS gives ['*'] (every state); containing NORDESTE gives the
    north-east states; otherwise the two-letter words of the text that are state codes, without repeats.
    """
    r = normalize_text(region, fold_accents=True)
    words = F.regexp_extract_all(r, F.lit(r"\b([A-Z]{2})\b"), 1)
    known = F.array(*[F.lit(s) for s in BRAZIL_STATES])
    listed = F.array_sort(F.array_distinct(F.array_intersect(words, known)))
    return (
        F.when(r == "", F.array().cast("array<string>"))
        .when(r.contains("TODAS"), F.array(F.lit("*")))
        .when(r.contains("NORDESTE"), F.array(*[F.lit(s) for s in sorted(NORTHEAST_STATES)]))
        .otherwise(listed)
    )


def contains_any(text: Column, patterns: list[str]) -> Column:
    """True when upper-cased `text` (NULL as '') contains any non-blank, upper-cased pattern."""
    cleaned = [p.strip().upper() for p in patterns if p is not None and p.strip()]
    if not cleaned:
        return F.lit(False)
    up = F.upper(F.coalesce(text, F.lit("")))
    cond = F.lit(False)
    for p in cleaned:
        cond = cond | up.contains(p)
    return cond


def quote_reference(internal_no: Column, number: Column, seq: Column) -> Column:
    """The order's trimmed internal number when not blank; else the quote number and its sequence.

    A numeric quote number gives `<number as integer>.<seq padded to 5 digits>` (the number alone when the sequence
    is NULL); a non-numeric one is shown as given; no quote gives ''.
    """
    internal = F.trim(internal_no)
    whole = F.when(F.trim(number).rlike(r"^[0-9]+([.][0-9]*)?$"), F.regexp_extract(F.trim(number), "^0*([0-9]+)", 1))
    numeric_ref = F.when(seq.isNotNull(), F.format_string("%s.%05d", whole, seq)).otherwise(whole)
    from_quote = F.when(whole.isNotNull(), numeric_ref).when(number.isNotNull(), number)
    return (
        F.when(internal.isNotNull() & (internal != ""), internal)
        .when(from_quote.isNotNull(), from_quote)
        .otherwise(F.lit(""))
    )


def safe_name(c: Column) -> Column:
    """A value usable as a folder name: runs of characters other than ASCII letters, digits, '-' and '_' become '_'.
    NULL stays NULL; callers supply their own fallback."""
    return F.regexp_replace(F.trim(c), r"[^A-Za-z0-9_-]+", "_")
