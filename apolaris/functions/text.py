"""Text normalisation, fuzzy matching signatures and encoding repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the separators U+001C to U+001F. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented Latin-1 uppercase letters, mapped by position to their base letters.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
UNMARKED = "AAAAAACEEEEIIIINOOOOOUUUUY"

# ASCII transliterations of the other characters that are folded in names.
ASCII_SPELLINGS = {
    "\xa0": " ",
    "ª": "a",
    "´": "'",
    "º": "o",
    "Ð": "D",
    "Ø": "O",
    "Ÿ": "Y",
}
ASCII_EXPANSIONS = {"Æ": "AE", "Þ": "Th"}

SIGNATURE_STRIDE = 256

# Number of segments a string is split into. Each coarse signature omits one segment.
OUTLINE_STRETCHES = 4


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean(text: Column | str) -> Column:
    """Trim and uppercase text, preserving accents and inner spaces. Nulls remain distinct from empty strings."""
    return F.upper(strip(text))


def remove_apostrophes(text: Column | str) -> Column:
    """Remove ASCII apostrophes."""
    return F.replace(text, F.lit("'"), F.lit(""))


def fold_uppercase_to_ascii(text: Column | str) -> Column:
    """Transliterate uppercase Latin-1 text to ASCII, leaving other scripts unchanged."""
    folded = F.translate(
        text,
        ACCENTED + "".join(ASCII_SPELLINGS),
        UNMARKED + "".join(ASCII_SPELLINGS.values()),
    )
    for letter, replacement in ASCII_EXPANSIONS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    return folded


def normalise_name(name: Column | str) -> Column:
    """Normalise a client name to the warehouse format.

    ASCII folding runs last, so an acute accent typed as an apostrophe is preserved as an apostrophe.
    """
    return fold_uppercase_to_ascii(remove_apostrophes(clean(name)))


def normalise_alphanumeric(text: Column | str) -> Column:
    """Normalise a code, such as a licence plate, to uppercase ASCII letters and digits only."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def skeleton(cleaned_text: Column | str) -> Column:
    """Build a comparison key by removing accents, spaces and punctuation from cleaned text."""
    return F.regexp_replace(
        F.translate(cleaned_text, ACCENTED, UNMARKED), "[^A-Z0-9]+", ""
    )


def one_edit_signatures(ascii_text: Column) -> Column:
    """Return signatures such that two strings share one if and only if their Levenshtein distance is at most one.

    Each signature encodes the prefix and suffix around a gap, which either falls between characters or covers one.
    Both are hashed, so the signature size is independent of the string length. Their full strides are hashed once
    and reused across gaps, which avoids rescanning a long string for every gap.
    """

    def precompute_hashes(data: Column) -> Column:
        sizes = F.sequence(F.lit(0), F.length(data), F.lit(SIGNATURE_STRIDE))
        prefix_hashes = F.transform(
            sizes, lambda size: F.xxhash64(F.substr(data, F.lit(1), size))
        )
        suffix_hashes = F.transform(
            sizes,
            lambda size: F.xxhash64(F.substr(data, F.length(data) - size + 1, size)),
        )
        return F.struct(
            data.alias("data"),
            prefix_hashes.alias("heads"),
            suffix_hashes.alias("tails"),
        )

    def build_signatures(text: Column) -> Column:
        def hash_affix(hash_field: str, size: Column, start: Column) -> Column:
            remainder = F.substr(text["data"], start + 1, size % SIGNATURE_STRIDE)
            return F.xxhash64(
                text[hash_field][(size / SIGNATURE_STRIDE).cast("int")], remainder
            )

        def build_gap_signature(gap: Column) -> Column:
            left = F.shiftright(gap, 1)
            right = F.shiftright(gap + 1, 1)
            prefix = hash_affix("heads", left, left - left % SIGNATURE_STRIDE)
            return F.struct(
                prefix.alias("before"),
                hash_affix("tails", F.length(text["data"]) - right, right).alias(
                    "after"
                ),
            )

        return F.transform(
            F.sequence(F.lit(0), 2 * F.length(text["data"])), build_gap_signature
        )

    return F.flatten(
        F.transform(
            F.transform(F.array(ascii_text.cast("binary")), precompute_hashes),
            build_signatures,
        )
    )


def one_edit_coarse_signatures(ascii_text: Column) -> list[Column]:
    """Return coarse signatures, each hashing the text outside one segment of the ``one_edit_signatures`` gaps.

    Two strings that share a signature also share the coarse signature at ``coarse_signature_index``. The first half
    of the list represents substitutions, and is sufficient for strings of equal length.
    """

    def build_signature(is_insertion: int, segment: int) -> Column:
        gap_count = F.length(ascii_text) + is_insertion
        start, end = (
            F.ceil(gap_count * bound / OUTLINE_STRETCHES).cast("int")
            for bound in (segment, segment + 1)
        )
        return F.xxhash64(
            gap_count,
            F.lit(segment),
            F.left(ascii_text, start),
            F.right(ascii_text, gap_count - end),
        )

    return [
        build_signature(is_insertion, segment)
        for is_insertion in (0, 1)
        for segment in range(OUTLINE_STRETCHES)
    ]


def coarse_signature_index(ascii_text: Column, place: Column) -> Column:
    """Map index ``place`` in ``one_edit_signatures`` to the matching index in ``one_edit_coarse_signatures``."""
    is_insertion = 1 - place % 2
    segment = F.floor(
        F.shiftright(place, 1)
        * OUTLINE_STRETCHES
        / (F.octet_length(ascii_text) + is_insertion)
    )
    return (is_insertion * OUTLINE_STRETCHES + segment).cast("int")


def decode_multibyte_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8. Return null if they are malformed or all ASCII."""
    text = F.try_validate_utf8(data.cast("string"))
    return F.when(F.length(text) < F.length(data), text)


def ungarble(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1. Return null for any other text."""
    return F.when(
        ~text.rlike(r"[^\x00-\xFF]"),
        decode_multibyte_utf8(F.encode(text, "ISO-8859-1")),
    )
