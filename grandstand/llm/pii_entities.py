"""PII detection using regular expressions that Spark SQL evaluates in time linear in the text length."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. A name is only ever replaced by another from its own list.
GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): (
        "Alice Barbara Carmen Catherine Charlotte Claudia Elizabeth Emily Emma Isabel Jane Jennifer Jessica Julia "
        "Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie "
        "Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Jacques James Javier John José "
        "Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel Paul Peter Philippe Pierre Richard Robert Thomas "
        "William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that mark the following capitalised word as a name.
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra|Srta)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora|г-н|г-жа)"

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
}

# Street types in English, French, German and Spanish, including the spaces that delimit them in an address.
_STREET = r" (?:Street|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane)"
_FRENCH_STREET = r",? (?:rue|avenue|boulevard|allée|impasse|quai) (?:de la |des |du |de |de l['’]|d['’])?"
_GERMAN_STREET = r"(?:straße|strasse|str\.|weg|gasse|allee|platz|[ -]Straße) (?=\d)"
_SPANISH_STREET = r"(?:Calle|Avenida|Paseo|Plaza) (?:de la |de los |del |de )?"

# Letters within a mention that are treated as formatting, like separators: street types and escaped line breaks.
FORMATTING_PATTERN = rf"{_FRENCH_STREET}|{_GERMAN_STREET}|^{_SPANISH_STREET}|\\[nr]"

# Thai, Japanese, Chinese and Korean do not require spaces between an entity and the surrounding words.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF"
_SPACED_SCRIPT_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_START = f"(?<!{_SPACED_SCRIPT_CHAR})"
_END = f"(?!{_SPACED_SCRIPT_CHAR})"

# No entity starts inside a lowercase word or with one followed by a space. This rejects most positions in prose early.
_NOT_LOWERCASE_WORD = r"(?<![a-z])(?![a-z]*+ )"

_NAME = r"(?:Ma?c|[OD]['’])?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_API_KEY_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|[sr]k_live_|xox[abpr]-)"
_SECRET_ASSIGNMENT = r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}"""
_LISTED_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_LENGTHS.items()
)
_NATIONAL_PHONE = (
    r"[2-9]\d\d \d{3} \d{4}|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,4}|0[1-9](?:[ .]\d\d){4}"
)


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. The parts of a mention matching ``prefix`` and ``suffix`` are preserved as formatting."""

    name: str
    pattern: str
    prefix: str = ""
    suffix: str = ""


STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?:(?<![._%+-])[{_SPACED_SCRIPT_CHAR}._%+-]++|(?<![{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}]++)"
        rf"@(?:(?:[{_SPACED_SCRIPT_CHAR}-]++|[{_UNSPACED_SCRIPT_RANGES}]++)\.){{1,16}}(?:[\p{{L}}&&{_SPACED_SCRIPT_CHAR}]{{2,}}+|[{_UNSPACED_SCRIPT_RANGES}]{{2,}}+)",
        suffix=r"\.\p{L}+",
    ),
    EntityType(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:{_LISTED_IBAN}|\w{{4}} ?[A-Z0-9]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?)",
    ),
    EntityType("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityType(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?=(?i:\d\w{{3}}|f[cd]\w\w|fe80):)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
    ),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    ),
    EntityType("ssn", r"\d{3}-\d\d-\d{4}"),
    EntityType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){7,14}"
        rf"|(?=\d)(?<!\d[ .,/-])(?:{_NATIONAL_PHONE})(?![ .,/-]\d)",
        prefix=r"0(?=[1-9])|\+\d{1,3}(?=\D)|\+?\d{1,3}?(?=(?:\D*\d){10}$)",
    ),
    EntityType(
        "street",
        rf"(?!(?:19|20)\d\d )\d{{1,5}}+[A-Za-z]?(?:(?: {_NAME}){{1,3}}{_STREET}|{_FRENCH_STREET}{_NAME}(?: {_NAME})?)"
        rf"|(?=\p{{Lu}})(?:\p{{Lu}}[\p{{L}}-]{{2,40}}?{_GERMAN_STREET}|{_SPANISH_STREET}{_NAME}(?: {_NAME})?,? )\d{{1,3}}+[a-z]?",
        suffix=_STREET,
    ),
)

# Matches API keys with a known prefix, long quoted hex strings, values assigned to credential-like names, three-part
# JWTs, and credentials in an authorization header, a URL or a private key block.
SECRET = EntityType(
    "secret",
    rf"""{_API_KEY_PREFIX}(?=[a-z-]{{0,64}}+[A-Z\d])[\w-]{{16,}}+"""
    rf"""|(?<=["'])(?:\p{{XDigit}}{{32,}}+|(?<={_SECRET_ASSIGNMENT}["'])[^\s"']{{6,}}+)(?=["'])"""
    rf"""|(?=[A-Za-z_+/-]{{0,64}}+\d)(?<={_SECRET_ASSIGNMENT})[\w+/-]{{8,}}+"""
    r"|(?<![_-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    r"|(?<=Bearer )(?=[A-Za-z_+/.-]{0,64}+\d)[\w+/.-]{16,}+"
    r"|(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{1,128}+(?=@)"
    r"|(?<=PRIVATE KEY-----)(?=\r?\n|\\[nr])[A-Za-z0-9+/=\s\\]{32,}+(?=-----END |\z)",
    prefix=f"{_API_KEY_PREFIX}|eyJ",
)
GIVEN_NAME = EntityType("given_name", _NAME)

# Family name suffixes that indicate gender.
_GENDERED_ENDING = r"(?iu:[oe]va?|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|ο[ςυ]|ης?)"
FAMILY_NAME = EntityType(
    "family_name", _NAME, suffix=rf"(?<=\p{{L}}{{3}}){_GENDERED_ENDING}"
)

ENTITY_TYPES = (*STRUCTURED_ENTITY_TYPES, SECRET, GIVEN_NAME, FAMILY_NAME)


def extract_person_names(text: Column, given_names: GivenNames) -> Column:
    """Extract the distinct words of names in ``text`` that follow a title or start with a known given name.

    Each word is returned in its original case, upper case and title case.
    """
    given_name_pattern = "|".join(
        rf"\Q{name}\E" for names in given_names.values() for name in names
    )
    non_title_pattern = rf"(?!{_TITLE} ){_NAME}"
    full_name_pattern = (
        rf"(?:(?:{given_name_pattern}) ){{1,3}}(?:\p{{Lu}}\. )?{non_title_pattern}"
    )
    word_pattern = rf"(?:{non_title_pattern}|\p{{Lu}}{{4,}}+)"
    person_pattern = rf"(?=[\p{{Lu}}г]){_START}(?:{_TITLE} (?:{full_name_pattern}|{word_pattern}(?: {word_pattern})?)|{full_name_pattern}){_END}"
    matches = F.regexp_extract_all(text, F.lit(person_pattern), 0)
    words = F.regexp_extract_all(
        F.array_join(matches, "\n"), F.lit(f"{_START}{word_pattern}"), 0
    )
    return F.array_distinct(
        F.flatten(
            F.transform(
                words, lambda word: F.array(word, F.upper(word), F.initcap(word))
            )
        )
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching all entity mentions in a text, including standalone occurrences of known ``names``."""
    static_pattern = (
        _NOT_LOWERCASE_WORD
        + _START
        + "(?:"
        + "|".join(
            entity_type.pattern for entity_type in (*STRUCTURED_ENTITY_TYPES, SECRET)
        )
    )
    longest_first = F.array_join(F.sort_array(names, asc=False), "|")
    names_pattern = F.when(
        F.size(names) > 0, F.concat(F.lit(r"|(?=\p{Lu})(?:"), longest_first, F.lit(")"))
    )
    return F.concat_ws("", F.lit(static_pattern), names_pattern, F.lit(f"){_END}"))


def classify_mention(mention: Column, names: Column, given_names: GivenNames) -> Column:
    """Return the entity type name for a mention that was matched using ``names``."""
    all_given_names = [name for group in given_names.values() for name in group]
    return F.coalesce(
        *[
            F.when(mention.rlike(rf"^(?:{entity_type.pattern})\z"), entity_type.name)
            for entity_type in STRUCTURED_ENTITY_TYPES
        ],
        F.when(
            mention.isin(*all_given_names, *map(str.upper, all_given_names)),
            GIVEN_NAME.name,
        ),
        F.when(F.array_contains(names, mention), FAMILY_NAME.name),
        F.lit(SECRET.name),
    )


def extract_mention_part(mention: Column, kind: Column, part: int) -> Column:
    """Extract a mention's preserved prefix (1), identifying body (2) or preserved suffix (3)."""
    parts = [
        F.when(
            kind == entity_type.name,
            F.regexp_extract(
                mention,
                rf"(?s)^({entity_type.prefix}|)(.*?)({entity_type.suffix}|)\z",
                part,
            ),
        )
        for entity_type in ENTITY_TYPES
        if entity_type.prefix or entity_type.suffix
    ]
    return F.coalesce(*parts, mention if part == 2 else F.lit(""))
