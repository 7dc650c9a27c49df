"""Text functions over ids, keys and payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where the encoding of web forms differs from percent-encoding, which leaves the
# unreserved characters of RFC 3986 as they are: 0-9, A-Z, a-z, '-', '.', '_', '~'.
_FORM_ENCODED = (("+", "%20"), ("*", "%2A"), ("%7E", "~"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_ids(ids, sep: str = ";") -> Column:
    """Join an array of ids into one string; null elements are skipped and
    separators inside ids are not escaped."""
    return F.array_join(_col(ids), sep)


def decode_utf8(c) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.

    Null stays null and the empty value stays the empty string."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_length(c) -> Column:
    """Byte length of a binary or UTF-8 string value; null stays null."""
    return F.octet_length(_col(c))


def percent_encode(c) -> Column:
    """Percent-encode the UTF-8 bytes of a string: unreserved bytes stay,
    every other byte becomes '%' and two upper-case hex digits."""
    form = F.url_encode(_col(c))
    for written, meant in _FORM_ENCODED:
        form = F.replace(form, F.lit(written), F.lit(meant))
    return form
