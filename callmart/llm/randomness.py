"""Randomness tests that distinguish generated keys from words and identifiers, in pure Spark SQL.

A token's encoding is the smallest alphabet that contains all of its characters. The characters of a key are
independent and uniform over that alphabet, so the following statistics sum to a chi-squared variable:

- the uniformity of its characters, and of their character classes, whose pooled counts suit short tokens better;
- the number of runs in the lower and upper half of the alphabet;
- the serial correlation between adjacent characters.

Passing these tests is weak evidence, because a short token passes all of them. The null hypothesis is therefore that
the token is ordinary text, under which the sum is noncentral chi-squared with noncentrality proportional to the token
length. The p-values go through a Benjamini-Hochberg procedure that weights tokens by length (Genovese, Roeder and
Wasserman, 2006).
"""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmart.llm.expressions import let, total

# Alphabets used to encode keys, smallest first. All have an even size.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "-_",
    "mixed": digits + ascii_uppercase + ascii_lowercase + "+/-_",
}
# Assumed minimum contribution of each character of ordinary text to the combined test statistic.
TEXT_EFFECT_SIZE = 0.9
# A token whose p-value under the random-key hypothesis is below this is ruled out as a key, regardless of length.
NON_RANDOM_P_THRESHOLD = 1e-6

_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
_CHARACTER_CLASSES = (
    "aeiou",
    _CONSONANTS,
    "AEIOU",
    _CONSONANTS.upper(),
    digits + "+/-_",
)
# Correlation between the runs and serial statistics of a uniform sequence.
_RUNS_SERIAL_CORRELATION = -0.75


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of two or more characters from the ``mixed`` alphabet.

    Returns a struct with the ``encoding``, the z-scores ``uniformity``, ``runs`` and ``serial``, the character class
    chi-squared statistic ``classes``, and ``p_text``: the probability that ordinary text of the same length looks at
    least as random.
    """

    def compute_statistics(token: Column, encoding: Column, codes: Column) -> Column:
        length = F.length(token)
        alphabet_size = F.length(encoding["alphabet"])
        lag_products = F.zip_with(
            F.slice(codes, 1, length - 1),
            F.slice(codes, 2, length - 1),
            lambda a, b: a * b,
        )
        sign_changes = F.size(F.filter(lag_products, lambda product: product < 0))

        def chi_squared_term(char_class: Column) -> Column:
            expected = length * F.length(char_class) / alphabet_size
            observed = F.size(
                F.filter(F.split(token, ""), lambda char: F.contains(char_class, char))
            )
            return F.pow(observed - expected, 2) / expected

        def squared_count(char: Column) -> Column:
            return F.pow(length - F.length(F.replace(token, char)), 2)

        sum_sq = total(F.transform(F.array_distinct(F.split(token, "")), squared_count))
        return F.struct(
            encoding["name"].alias("encoding"),
            _chi_squared_to_z_score(
                sum_sq * alphabet_size / length - length, alphabet_size - 1
            ).alias("uniformity"),
            total(F.transform(encoding["classes"], chi_squared_term)).alias("classes"),
            ((2 * sign_changes - (length - 1)) / F.sqrt(length - 1)).alias("runs"),
            (
                total(lag_products)
                * 12
                / (alphabet_size * alphabet_size - 1)
                / F.sqrt(length - 1)
            ).alias("serial"),
        )

    def add_p_value(token: Column, encoding: Column, stats: Column) -> Column:
        correlation = _RUNS_SERIAL_CORRELATION
        serial_residual = (stats["serial"] - correlation * stats["runs"]) / math.sqrt(
            1 - correlation**2
        )
        chi_squared = (
            stats["classes"]
            + stats["uniformity"] ** 2
            + stats["runs"] ** 2
            + serial_residual**2
        )
        dof = F.size(encoding["classes"]) + 2
        p_key = _normal_cdf(-_chi_squared_to_z_score(chi_squared, dof))
        p_text = _normal_cdf(
            F.sqrt(chi_squared) - F.sqrt(TEXT_EFFECT_SIZE * F.length(token) + dof - 1)
        )
        return stats.withField(
            "p_text", F.when(p_key < NON_RANDOM_P_THRESHOLD, 1.0).otherwise(p_text)
        )

    def score_token(token: Column, encoding: Column) -> Column:
        midpoint = (F.length(encoding["alphabet"]) + 1) / 2
        centred_codes = F.transform(
            F.split(token, ""),
            lambda char: F.instr(encoding["alphabet"], char) - midpoint,
        )
        stats = let(
            centred_codes, lambda codes: compute_statistics(token, encoding, codes)
        )
        return let(stats, lambda results: add_p_value(token, encoding, results))

    return let(
        token,
        lambda value: let(
            _detect_encoding(value), lambda encoding: score_token(value, encoding)
        ),
    )


def filter_by_fdr(candidates: Column, false_discovery_rate: float) -> Column:
    """Return the candidates that a weighted Benjamini-Hochberg procedure classifies as random.

    ``candidates`` is an array of structs with ``start``, ``end`` and ``p_text``. The expected proportion of ordinary
    text in the result is at most ``false_discovery_rate``.
    """

    def weight(candidate: Column) -> Column:
        return F.log(candidate["end"] - candidate["start"])

    def step_up(ranked: Column, total_weight: Column) -> Column:
        def passing_rank(entry: Column, index: Column) -> Column:
            return F.when(
                entry["weighted_p"] * total_weight
                <= false_discovery_rate * (index + 1),
                index + 1,
            )

        return F.slice(
            ranked["candidate"],
            1,
            F.coalesce(F.array_max(F.transform(ranked, passing_rank)), F.lit(0)),
        )

    def select_significant(scored: Column) -> Column:
        entries = F.transform(
            scored,
            lambda x: F.struct(
                (x["p_text"] / weight(x)).alias("weighted_p"), x.alias("candidate")
            ),
        )
        total_weight = total(F.transform(scored, weight))
        return let(
            F.sort_array(entries),
            lambda ranked: let(total_weight, lambda w: step_up(ranked, w)),
        )

    return let(candidates, select_significant)


def _detect_encoding(token: Column) -> Column:
    case_expr = F.when(F.lit(False), None)
    for name, alphabet in ENCODINGS.items():
        classes = [
            "".join(char for char in members if char in alphabet)
            for members in _CHARACTER_CLASSES
        ]
        fields = {
            "name": name,
            "alphabet": alphabet,
            "classes": [members for members in classes if members],
        }
        escaped_alphabet = "".join(
            char if char in ascii_letters + digits else f"\\{char}" for char in alphabet
        )
        encoding = F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items())
        )
        case_expr = case_expr.when(~token.rlike(f"[^{escaped_alphabet}]"), encoding)
    return case_expr


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Return the z-score with the same tail probability, using the Wilson-Hilferty cube root approximation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(chi_squared / dof) - 1 + variance) / F.sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF with Page's logistic approximation, accurate to within 0.0002."""
    return let(z, lambda x: 1 / (1 + F.exp(-1.5976 * x - 0.070566 * x**3)))
