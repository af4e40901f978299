"""Column expressions for item names, composite keys and item code segments."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    pmod,
    regexp_extract,
    replace,
    rpad,
    xxhash64,
)

from leadwise.functions.values import strip

# ASCII and full-width parentheses, which are used interchangeably in manually entered item names.
PARENTHESES = "()（）"

# Start position (1-based) and length of the four segments of a 14-character item code.
ITEM_CODE_SEGMENTS = ((1, 2), (3, 4), (7, 4), (11, 4))
ITEM_CODE_LENGTH = 14


def clean_name(name: Column) -> Column:
    """Remove parentheses from an item name and trim it, so that its variants compare equal."""
    for parenthesis in PARENTHESES:
        name = replace(name, lit(parenthesis))
    return strip(name)


def name_spec(name: Column, spec: Column, missing: str = "0") -> Column:
    """Concatenate name and specification, substituting `missing` for a null part."""
    placeholder = lit(missing)
    return concat(coalesce(name, placeholder), lit("_"), coalesce(spec, placeholder))


def work_order_key(mo_type: Column, mo_no: Column) -> Column:
    """Build the `type-number` work order key that planners use; null if either part is null."""
    return concat(mo_type, lit("-"), mo_no)


def item_prefix(item_id: Column, prefixes: Sequence[str]) -> Column:
    """Return the first prefix matching the id in upper or lower case, uppercased; else null."""
    prefix_map = {
        to_case(prefix): prefix.upper()
        for prefix in prefixes
        for to_case in (str.upper, str.lower)
    }
    matched_prefix = regexp_extract(
        item_id, f"^({'|'.join(map(re.escape, prefix_map))})", 1
    )
    return create_map(*[lit(text) for pair in prefix_map.items() for text in pair])[
        matched_prefix
    ]


def item_segments(item_id: Column) -> list[Column]:
    """Split an item code into its four segments, right-padding short codes with spaces."""
    padded = rpad(item_id, ITEM_CODE_LENGTH, " ")
    return [padded.substr(start, length) for start, length in ITEM_CODE_SEGMENTS]


def hash_bucket(num_buckets: int, *columns: Column) -> Column:
    """Hash `columns` deterministically to a bucket from 0 to `num_buckets` - 1."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
