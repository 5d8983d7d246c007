"""PII pseudonymization with keyed, format-preserving surrogates, implemented entirely in Spark SQL.

An *entity* consists of a kind and an identity: a mention's letters and digits, lowercased and without separators.
Each entity in the corpus gets one surrogate derived from its HMAC, so all its mentions are replaced consistently.
Candidates that collide with a real entity or another surrogate are regenerated, so distinct entities stay distinct.
The surrogate is then formatted to match each mention. Digits map to digits and vowels to vowels, letters keep their
script and case, check digits remain valid, and names keep their gender.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.llm.frames import (
    pack_passthrough_columns,
    bind_once,
    named,
    materialize,
    materialize_result,
)
from grandstand.llm.pii_entities import (
    FAMILY_NAME,
    GIVEN_NAME,
    GIVEN_NAMES,
    FORMATTING_PATTERN,
    GivenNames,
    classify_mention,
    extract_mention_part,
    build_mention_pattern,
    extract_person_names,
)
from grandstand.plans.once import with_column_no_pushdown

_SIGN = r"[\p{L}\p{N}]"
_SEPARATOR = r"[^\p{L}\p{N}]"
_SEPARATOR_AND_CHAR_PATTERN = rf"\G((?:{FORMATTING_PATTERN}|{_SEPARATOR})*+)({_SIGN}?)"
_ENTITY_KEY = ["kind", "identity"]

# Candidates grow by one character after every this many attempts, in case a format's values are nearly exhausted.
_ATTEMPTS_PER_WIDTH = 4
_MAX_ATTEMPTS = 64


def _char_range(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# Replacement alphabets by character class. A lowercase character uses the first class it matches.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", 17),
    r"\p{IsHebrew}": _char_range("א", 10),
    r"\p{IsDevanagari}": _char_range("क", 20),
    r"\p{IsThai}": _char_range("ง", 24),
    r"\p{IsHiragana}": _char_range("か", 24),
    r"\p{IsKatakana}": _char_range("カ", 24),
    r"\p{IsHangul}": _char_range("가", 128),
    r"\p{IsHan}": _char_range("一", 128),
    ".": "bcdfghjklmnprstvz",
}


def replace_personal_data(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    count_col: str | None = "n_replaced",
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in ``text_col`` with surrogates and count them in ``count_col``, overwriting it if present.

    Covers e-mail, IP and street addresses, phone, card, IBAN and social security numbers, secrets, and person names
    identified by a title or one of the ``given_names``. Given names are swapped within their list; no other surrogate
    equals an entity in the input. Output is deterministic for a given ``key`` and input, and a guessed original cannot
    be verified without the key. Spark query plans expose values derived from the key, so treat them as secret too.

    Texts are scanned in full. Those without entities, including null and empty texts, are unchanged. Other columns
    are passed through and may hold anything. Duplicate rows are preserved, and empty input gives empty output.
    """
    text = named(text_col)
    rows = docs.select(pack_passthrough_columns(docs.columns, ()), _digest(text))
    replacements = _build_replacements(
        docs.select(text.alias("text")), key, given_names
    )

    original = F.col("row")[text_col]
    segments = F.split(original, build_mention_pattern(F.col("names")))
    interleaved = F.array_join(
        F.zip_with(
            segments,
            "replacements",
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
    rewritten = F.when(F.col("replacements").isNull(), original).otherwise(interleaved)
    columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() != (count_col or "").lower()
    }
    columns[text_col] = rewritten
    if count_col:
        columns[count_col] = F.nvl(F.array_size("replacements"), F.lit(0)).cast("long")
    joined = rows.join(replacements.hint("shuffle_hash"), "digest", "left")
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Add a ``surrogate`` column to distinct rows of ``kind`` and ``identity``.

    Within a kind, surrogates are unique and never equal a real identity. If several entities generate the same
    unused value, it is assigned to the smallest identity and the others retry.
    """
    pending = materialize(entities, "entities")
    reserved = pending.select("kind", F.col("identity").alias("surrogate"))
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(key, F.concat_ws(":", F.lit(attempt), *_ENTITY_KEY))
        candidates = with_column_no_pushdown(
            pending,
            "surrogate",
            bind_once(
                seed,
                lambda bound_seed: _generate_candidate(
                    bound_seed, attempt // _ATTEMPTS_PER_WIDTH
                ),
            ),
        )
        deduped = (
            candidates.filter(~_is_ambiguous_surname(given_names))
            .groupBy("kind", "surrogate")
            .agg(F.min("identity"))
        )
        accepted = deduped.toDF("kind", "surrogate", "identity").join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned.append(materialize(accepted, "surrogates"))
        reserved = reserved.unionByName(assigned[-1].drop("identity"))
        pending = materialize(
            pending.join(assigned[-1], _ENTITY_KEY, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
    raise RuntimeError(
        f"The corpus leaves no free surrogates of the kind {pending.first()['kind']}"
    )


@materialize_result("replacements")
def _build_replacements(
    texts: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Return the ordered ``replacements`` and detected ``names`` for each text with entities, keyed by ``digest``."""
    mentions = materialize(_extract_mentions(texts, given_names), "mentions")
    entities = (
        mentions.filter(F.col("kind") != GIVEN_NAME.name)
        .select(*_ENTITY_KEY)
        .distinct()
    )
    with_surrogates = mentions.join(
        assign_surrogates(entities, key, given_names), _ENTITY_KEY, "left"
    )
    sorted_replacements = F.sort_array(
        F.collect_list(
            F.struct("at", _format_replacement(key, given_names).alias("text"))
        )
    )
    return with_surrogates.groupBy("digest").agg(
        sorted_replacements["text"].alias("replacements"), F.max("names").alias("names")
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _extract_mentions(texts: DataFrame, given_names: GivenNames) -> DataFrame:
    """Return one row per mention in each distinct text, split into prefix, body and suffix.

    Only the first mention of each text has ``names`` populated.
    """
    with_names = with_column_no_pushdown(
        texts, "names", extract_person_names(F.col("text"), given_names)
    )
    with_matches = with_column_no_pushdown(
        with_names,
        "found",
        F.regexp_extract_all("text", build_mention_pattern(F.col("names")), 0),
    )
    mention, kind = F.col("mention"), F.col("kind")
    normalized_body = F.regexp_replace(
        F.lower(F.regexp_replace("body", FORMATTING_PATTERN, "")), _SEPARATOR, ""
    )
    return (
        with_matches.filter(F.size("found") > 0)
        .select(_digest(F.col("text")), "names", "found")
        .distinct()
        .select("digest", "names", F.posexplode("found").alias("at", "mention"))
        .withColumn("kind", classify_mention(mention, F.col("names"), given_names))
        .withColumn("names", F.when(F.col("at") == 0, F.col("names")))
        .withColumns(
            {
                name: extract_mention_part(mention, kind, part)
                for part, name in enumerate(("prefix", "body", "suffix"), 1)
            }
        )
        .withColumn(
            "identity", F.when(kind == "ipv4", mention).otherwise(normalized_body)
        )
        .drop("mention")
    )


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, keyed with the SHA-256 of ``key``."""
    block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _pick_char(alphabet: str, seed: Column, index: Column) -> Column:
    return F.substr(
        F.lit(alphabet),
        F.pmod(F.xxhash64(seed, index), F.lit(len(alphabet))).cast("int") + 1,
        F.lit(1),
    )


def _extract_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SIGN), 0)


def _generate_candidate(seed: Column, extra_chars: int) -> Column:
    """Generate a candidate surrogate in the format of the row's ``identity``, extended by ``extra_chars``."""
    kind, identity = F.col("kind"), F.col("identity")
    is_hex_identity = kind.isin("secret", "ipv6") & identity.rlike(r"^\p{XDigit}*+\z")
    padded = F.concat(
        identity,
        F.repeat(F.right(F.concat(F.lit("0"), identity), F.lit(1)), extra_chars),
    )

    def replace_char(char: Column, index: Column, is_hex: Column) -> Column:
        replacement = F.when(
            is_hex & char.between("a", "f"), _pick_char("abcdef", seed, index)
        )
        # Phone, social security and house numbers all restrict their leading digit.
        replacement = replacement.when(
            (index == 0) & kind.isin("phone", "ssn"), _pick_char("234578", seed, index)
        )
        replacement = replacement.when(
            (kind == "street") & char.between("0", "9"),
            _pick_char("123456789", seed, index),
        )
        for char_class, alphabet in _ALPHABETS.items():
            replacement = replacement.when(
                char.rlike(char_class), _pick_char(alphabet, seed, index)
            )
        return replacement

    def apply_check_digits(value: Column) -> Column:
        card = _with_luhn_check_digit(value, identity)
        iban = _with_iban_check_digits(value, identity)
        return F.when(kind == "card", card).when(kind == "iban", iban).otherwise(value)

    chars = bind_once(
        is_hex_identity,
        lambda is_hex: F.transform(
            _extract_characters(padded),
            lambda char, index: replace_char(char, index, is_hex),
        ),
    )
    address = _generate_ip_address(identity, seed, any_width=extra_chars > 0)
    return F.when(kind == "ipv4", address).otherwise(
        bind_once(F.array_join(chars, ""), apply_check_digits)
    )


def _generate_ip_address(original: Column, seed: Column, any_width: bool) -> Column:
    def generate_octet(original_octet: Column, index: Column) -> Column:
        width_idx = F.length(original_octet) - 1
        min_value = F.lit(1) if any_width else F.lit([1, 10, 100])[width_idx]
        num_values = F.lit(254) if any_width else F.lit([9, 90, 155])[width_idx]
        return (min_value + F.pmod(F.xxhash64(seed, index), num_values)).cast("string")

    return F.array_join(F.transform(F.split(original, r"\."), generate_octet), ".")


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = _extract_characters(F.reverse(digits)).cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _with_luhn_check_digit(value: Column, original: Column) -> Column:
    """Return ``value`` with the original's card network digit, Luhn-valid if and only if the original is."""
    payload = F.concat(
        F.left(original, F.lit(1)), F.substr(value, F.lit(2), F.length(value) - 2)
    )
    return F.concat(
        payload,
        F.pmod(
            _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _with_iban_check_digits(value: Column, original: Column) -> Column:
    """Return ``value`` with the original's country code and valid ISO 13616 check digits."""
    country = F.left(original, F.lit(2))
    account = F.substr(value, F.lit(5))
    numbers = F.transform(
        _extract_characters(F.concat(account, country, F.lit("00"))),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _is_ambiguous_surname(given_names: GivenNames) -> Column:
    """Check whether a candidate family name matches a given name or ends in a gendered suffix."""
    all_given_names = [name.lower() for names in given_names.values() for name in names]
    surrogate = F.col("surrogate")
    return (F.col("kind") == FAMILY_NAME.name) & (
        surrogate.isin(all_given_names) | surrogate.rlike(rf"{FAMILY_NAME.suffix}\z")
    )


def _build_given_name_map(key: str, given_names: GivenNames) -> Column:
    """Map each given name to the next in its list, in a cyclic order that can only be derived with ``key``."""
    name_map = {}
    for names in given_names.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_map |= zip(shuffled, shuffled[1:] + shuffled[:1])
    name_map = {
        name.upper(): replacement.upper() for name, replacement in name_map.items()
    } | name_map
    return F.str_to_map(
        F.lit(
            ",".join(f"{name}:{replacement}" for name, replacement in name_map.items())
        )
    )


def _format_replacement(key: str, given_names: GivenNames) -> Column:
    """Format a mention's ``surrogate`` with the separators and case of its ``body``, keeping its prefix and suffix."""

    def format_char(slot: Column) -> Column:
        is_upper = slot["old"] != F.lower(slot["old"])
        return F.concat_ws(
            "",
            slot["gap"],
            F.when(is_upper, F.upper(slot["new"])).otherwise(slot["new"]),
        )

    body = F.col("body")
    surrogate = F.col("surrogate")
    separators, chars = (
        F.regexp_extract_all(body, F.lit(_SEPARATOR_AND_CHAR_PATTERN), group)
        for group in (1, 2)
    )
    slots = F.arrays_zip(
        separators.alias("gap"),
        chars.alias("old"),
        _extract_characters(surrogate).alias("new"),
    )
    return (
        F.when(
            F.col("kind") == GIVEN_NAME.name,
            _build_given_name_map(key, given_names)[body],
        )
        .when(F.col("kind") == "ipv4", surrogate)
        .otherwise(
            F.concat(
                "prefix", F.array_join(F.transform(slots, format_char), ""), "suffix"
            )
        )
    )
