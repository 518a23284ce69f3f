"""Text normalisation and tokenisation expressions for item texts.

Cleaning is, in this order: lower-case; delete every '<' up to the nearest following '>';
decode XML entities once, left to right. Because tags go first, an escaped tag such as
'&lt;i&gt;' becomes '<i>' and survives. Only the five XML entities and numeric references are
decoded; HTML-only names such as '&nbsp;' stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed from item tokens.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
TAG_PATTERN = r"<[^>]*>"
# The five XML entities and numeric references.
ENTITY_PATTERN = r"&(amp|lt|gt|quot|apos|#[xX][0-9a-fA-F]+|#[0-9]+);"
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def _entity_text(name: Column) -> Column:
    """The character of an entity ('lt', '#233' or '#xE9'); one that stands for none stays as written."""
    is_hex = F.lower(F.substring(name, 2, 1)) == "x"
    digits = F.regexp_replace(name, "^#[xX]?0*", "")
    code = F.when(is_hex, F.when(F.length(digits) <= 6, F.conv(digits, 16, 10))).otherwise(digits).try_cast("bigint")
    valid = F.coalesce((code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF), F.lit(False))
    text = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(F.concat(F.lit("&"), name, F.lit(";")))
    for entity, char in NAMED_ENTITIES.items():
        text = F.when(name == entity, F.lit(char)).otherwise(text)
    return text


def decode_xml_entities(text: Column) -> Column:
    """Decode &amp; &lt; &gt; &quot; &apos; &#N; &#xH; once, without re-decoding results."""
    parts = F.split(text, ENTITY_PATTERN, -1)
    decoded = F.transform(F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), 1), _entity_text)
    return F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.size(parts) - 1),
            lambda i: F.concat(F.get(parts, i), F.coalesce(F.get(decoded, i), F.lit(""))),
        ),
        "",
    )


def clean_text(text: Column) -> Column:
    return decode_xml_entities(F.regexp_replace(F.lower(text), TAG_PATTERN, ""))


def kept_tokens(text: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """Lower-cased letter/digit runs of ``text`` without stop words, as an array."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return tokens
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))
