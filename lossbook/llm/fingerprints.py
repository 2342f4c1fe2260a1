"""Column expressions for homomorphic fingerprints of a text's multiset of paragraphs.

Each paragraph is hashed to a wide vector, and the fingerprint is the sum of those vectors, each
lane modulo 2**32. It is therefore order-independent but sensitive to duplicates. A paragraph is
inserted or deleted by adding or subtracting its vector, without reading the rest of the text.

The leading lanes of a paragraph's vector are uniform hashes of the whole paragraph and determine
equality. In the remaining lanes, each sentence contributes plus or minus the square root of its
length. Their cosine similarity thus estimates the fraction of text in shared sentences, even if a
paragraph was edited. The hash guards against accidental collisions but is not cryptographic.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    concat,
    conv,
    getbit,
    greatest,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

UNIFORM_LANES = 32
SIGNED_LANES = 64
LANES = UNIFORM_LANES + SIGNED_LANES

_MODULUS = 2**32
_PARAGRAPH = r"[^\r\n]+"

# A sentence ends at Latin or CJK terminal punctuation, at a line break, or after 200 characters.
_STOPS = ".!?\u3002\uff01\uff1f"
_SENTENCE = rf"[^{_STOPS}\s][^{_STOPS}\r\n]{{0,199}}"


def fingerprint(text: Column) -> Column:
    """Sum the hash vectors of all non-empty lines. Null, empty or newline-only text gives zeros."""
    uniform = _sum_of_vectors(
        text, _PARAGRAPH, _paragraph_seed, _uniform_lane, UNIFORM_LANES
    )
    signed = _sum_of_vectors(
        text, _SENTENCE, _sentence_seed, _signed_lane, SIGNED_LANES
    )
    return transform(concat(uniform, signed), _wrap_lane)


def add_paragraphs(vector: Column, text: Column) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` added."""
    return zip_with(
        vector, fingerprint(text), lambda current, delta: _wrap_lane(current + delta)
    )


def delete(vector: Column, text: Column) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` removed."""
    return zip_with(
        vector, fingerprint(text), lambda current, delta: _wrap_lane(current - delta)
    )


def merge_fingerprints(vector: Column) -> Column:
    """Aggregate the fingerprints of a group, such as a shard or a corpus, into one."""
    sums = (F.sum(vector[lane].cast("decimal(20)")) for lane in range(LANES))
    return array(*[coalesce(total % _MODULUS, lit(0)).cast("long") for total in sums])


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity in [0, 1], with an error of about 0.1. Equal fingerprints give exactly 1.

    Pass materialized columns, because each argument is evaluated several times.
    """
    norm_product = sqrt(
        _signed_dot_product(left, left) * _signed_dot_product(right, right)
    )
    cosine = coalesce(
        try_divide(_signed_dot_product(left, right), norm_product), lit(0.0)
    )
    estimate = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).when(left != right, estimate)


def to_hex(vector: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per lane."""
    return lower(
        array_join(transform(vector, lambda lane: lpad(F.hex(lane), 8, "0")), "")
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    lanes = regexp_extract_all(hex_string, lit(".{8}"), 0)
    return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))


def _sum_of_vectors(
    text: Column,
    pattern: str,
    seed_fn: Callable[[Column], Column],
    lane_fn: Callable[[Column, Column], Column],
    num_lanes: int,
) -> Column:
    """Sum the vectors of all regex matches, reading each match once to seed all of its lanes."""

    def add_vector(acc: Column, seed: Column) -> Column:
        return transform(acc, lambda total, lane: total + lane_fn(seed, lane))

    matches = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
    zeros = array_repeat(lit(0).cast("long"), num_lanes)
    return aggregate(transform(matches, seed_fn), zeros, add_vector)


def _paragraph_seed(paragraph: Column) -> Column:
    return array(xxhash64(lit(0), paragraph), xxhash64(lit(1), paragraph))


def _uniform_lane(seed: Column, lane: Column) -> Column:
    return _wrap_lane(xxhash64(lane, seed[0], seed[1]))


def _sentence_seed(sentence: Column) -> Column:
    weight = ceil(sqrt(octet_length(sentence)))
    return struct(xxhash64(sentence).alias("signs"), weight.alias("weight"))


def _signed_lane(seed: Column, lane: Column) -> Column:
    return (2 * getbit(seed["signs"], lane) - 1) * seed["weight"]


def _wrap_lane(lane: Column) -> Column:
    return lane.bitwiseAND(_MODULUS - 1)


def _signed_dot_product(left: Column, right: Column) -> Column:
    def to_signed(lane: Column) -> Column:
        return (_wrap_lane(lane + _MODULUS // 2) - _MODULUS // 2).cast("double")

    signed_slices = (
        F.slice(vector, UNIFORM_LANES + 1, SIGNED_LANES) for vector in (left, right)
    )
    products = zip_with(*signed_slices, lambda a, b: to_signed(a) * to_signed(b))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
