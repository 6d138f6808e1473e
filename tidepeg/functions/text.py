"""Normalisation of user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    substr,
    substring,
    translate,
    unhex,
    when,
)

_FOLDER_CHARACTERS = "A-Za-z0-9_.:-"
# The first byte of a packed string identifies the encoding of its payload.
_VERBATIM, _HEX = b"\0", b"\1"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def normalize_tag(tag: Column) -> Column:
    """Trim a free-text tag and replace each space with an underscore."""
    return translate(trim_whitespace(tag), " ", "_")


def default_if_empty(text: Column, default: Column) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return when(text != "", text).otherwise(default)


def is_yes(answer: Column) -> Column:
    """Check whether the answer is ``y``, ignoring case and surrounding whitespace."""
    return lower(trim_whitespace(answer)).eqNullSafe("y")


def sanitize_folder_name(text: Column) -> Column:
    """Convert a string to a short, filesystem-safe folder name.

    Names that are already safe are unchanged. Others become a sanitised prefix plus a hash of the full string to
    avoid collisions.
    """
    text = coalesce(text, lit(""))
    prefix = substring(regexp_replace(text, f"[^{_FOLDER_CHARACTERS}]", "_"), 1, 48)
    digest = substring(sha2(text, 256), 1, 24)
    return when(text.rlike(rf"\A[{_FOLDER_CHARACTERS}]{{1,64}}\z"), text).otherwise(
        concat_ws("~", prefix, digest)
    )


def pack_hex(text: Column | str) -> Column:
    """Losslessly encode any string as binary, preserving equality but not necessarily sort order.

    Lower-case ``0x`` hashes and addresses, which compress poorly in shuffles, shrink to half their size.
    """
    text = col(text) if isinstance(text, str) else text
    is_hex = text.rlike(r"\A0x[0-9a-f]*\z") & (octet_length(text) % 2 == 0)
    packed = concat(lit(_HEX), unhex(substr(text, lit(3))))
    return when(is_hex, packed).otherwise(concat(lit(_VERBATIM), text.cast("binary")))


def unpack_hex(packed: Column | str) -> Column:
    """Decode the output of ``pack_hex`` to the original string."""
    payload = substr(packed, lit(2))
    hex_string = concat(lit("0x"), lower(F.hex(payload)))
    return when(substring(packed, 1, 1) == lit(_HEX), hex_string).otherwise(
        payload.cast("string")
    )
