"""Personal data in texts replaced by surrogates of the same type, keyed so that they repeat.

Every distinct entity of the corpus (an address, a number, a name) draws one surrogate from a
keyed hash. Draws that meet another entity's surrogate or a value that really occurs are drawn
again, so different entities stay different, and all mentions of one entity, however they are
spaced or capitalised, read alike. Each mention keeps its own format. People are found by their
titles; the words of their names are then replaced wherever the same document has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.expressions import bind
from velolake.session import cut_lineage, small_lookup

# Titles that announce a person, by gender, in the languages covered.
MALE_TITLES = ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "господин", "г-н"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "госпожа", "г-жа"]
OTHER_TITLES = ["Dr", "Doctor", "Prof", "Professor", "Mx", "Rev", "Doktor", "Docteur", "Professeur", "Doctora", "Dra", "Profesor", "Profesora",
                "Dott", "Dottore", "Dottoressa", "доктор", "профессор", "д-р"]
TITLES = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
BLANK = r"[\x20\x09\x{A0}]{1,3}"
# A capitalised word of two letters or more, without a possessive ending.
NAME = r"(?<!\p{L})\p{Lu}(?=[\p{L}'’])\p{L}*+(?:['’-]\p{L}{2,}+)*+"
INITIAL = r"\p{Lu}(?:\.(?:-?\p{Lu}\.)*+|(?![\p{L}'’]))"
PARTICLE = r"(?:von|van|der|den|zu|de|del|della|la|le|di|da|du|dos)"
NAME_WORD = rf"(?:{PARTICLE}{BLANK})*+(?:{NAME}|{INITIAL})"
# Titles, then all words of the name.
PERSON = rf"(?<!\p{{L}})((?:(?:{TITLES})\.?{BLANK})++)({NAME_WORD}(?:{BLANK}{NAME_WORD})*+)"
# Characters before the @ of an address: ASCII letters, digits and signs, and all letters beyond ASCII.
LOCAL = r"A-Za-z0-9._%+\-\x{C0}-\x{FFFF}"

PATTERNS = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)*\.\p{{L}}{{2,}}",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z]{0,4}[0-9]{2,4}){3,8}(?![\p{L}\p{N}])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,5}\)?){2,5}|\([0-9]{2,5}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
             r"|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
ENTITY = "|".join(PATTERNS.values())
# Every text with an entity matches this quick test.
HINT = rf"@|[0-9](?:[^\p{{L}}\n]{{0,3}}[0-9]){{3}}|(?<!\p{{L}})(?:{TITLES})\.?{BLANK}\p{{L}}|[A-Z]{{2}}[0-9]{{2}}"

# Syllables of surrogate names and their endings by gender, for each script.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ha", "ju", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ze"],
    "cyrillic": ["ба", "де", "фи", "го", "ха", "жу", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе"],
}
ENDINGS = {"latin": {"male": "n", "female": "na", "": "r"}, "cyrillic": {"male": "н", "female": "на", "": "р"}}
MAX_DRAWS = 100

# The country code of a phone number is no part of its canonical value.
COUNTRY = r"^\+[0-9]{1,3}(?=[ .(-])"


MENTIONS = "array<struct<place:int,value:string,kind:string,canonical:string,gender:string>>"


def people(text: Column) -> Column:
    """The words of all names that follow a title, as mentions without a place."""
    titles, names = (F.regexp_extract_all(text, F.lit(PERSON), F.lit(group)) for group in (1, 2))

    def one(name: Column, title: Column) -> Column:
        has = lambda listed: title.rlike(rf"(?<!\p{{L}})(?:{'|'.join(listed)})(?!\p{{L}})")
        gender = F.when(has(FEMALE_TITLES), "female").when(has(MALE_TITLES), "male").otherwise("")
        return bind(F.regexp_extract_all(name, F.lit(NAME), F.lit(0)), lambda words: F.transform(words, lambda word, i: F.struct(
            F.lit(None).cast("int").alias("place"), word.alias("value"), F.lit("name").alias("kind"), F.lower(word).alias("canonical"),
            F.when(i < F.size(words) - 1, gender).otherwise("").alias("gender"))))

    return F.flatten(F.zip_with(names, titles, one))


def mentions(text: Column) -> Column:
    """The entities of a text, each with its type, canonical value and, for given names, gender.

    All but names have their place in order.
    """

    def one(value: Column, i: Column) -> Column:
        kind = F.when(value.contains("@"), "email")
        for name, pattern in list(PATTERNS.items())[1:-1]:
            kind = kind.when(value.rlike(f"^(?:{pattern})$"), name)
        kind = kind.otherwise("id")
        digits = F.regexp_replace(F.regexp_replace(value, COUNTRY, ""), "[^0-9]", "")
        canonical = F.when(kind.isin("phone", "card", "id"), digits).when(
            kind == "iban", F.regexp_replace(value, " ", "")).otherwise(F.lower(value))
        return F.struct(i.alias("place"), value.alias("value"), kind.alias("kind"), canonical.alias("canonical"), F.lit("").alias("gender"))

    placed = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), one)
    return F.when(text.rlike(HINT), F.concat(placed.cast(MENTIONS), people(text).cast(MENTIONS))).otherwise(F.array().cast(MENTIONS))


def rename(text: Column, names: Column) -> Column:
    """``text`` with every capitalised word that is a key of ``names`` replaced by its value."""
    found = F.regexp_extract_all(text, F.lit(NAME), F.lit(0))
    return bind(found, lambda words: F.array_join(F.transform(F.split(text, NAME, -1), lambda gap, i: F.concat(gap, F.coalesce(
        in_format(F.get(words, i), F.lit("name"), F.try_element_at(names, F.lower(F.get(words, i)))), F.get(words, i), F.lit("")))), ""))


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by those of ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(form, ""), start, lambda s, c: F.struct(
        F.concat(s["out"], F.when(c.rlike("[0-9]"), digits.substr(s["at"], F.lit(1))).otherwise(c)).alias("out"),
        (s["at"] + c.rlike("[0-9]").cast("int")).alias("at")), lambda s: s["out"])


def draw(kind: Column, canonical: Column, gender: Column, key: str, attempt: int) -> Column:
    """The surrogate of a canonical value at the given attempt."""
    noise = F.sha2(F.concat_ws("\n", F.lit(key), kind, canonical, F.lit(attempt)).cast("binary"), 256)
    digits = F.translate(noise, "abcdef", "012345")
    letters = F.translate(noise, "0123456789", "ghijklmnop")
    size = F.length(canonical)

    def octet(i: int) -> Column:
        return (F.conv(F.substring(noise, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string")

    # A card keeps its first digit; its last makes the check sum hold exactly if it held before.
    stem = F.concat(F.substring(canonical, 1, 1), digits.substr(F.lit(1), size - 2))
    card = F.filter(F.transform(F.array(*map(F.lit, "0123456789")), lambda d: F.concat(stem, d)),
                    lambda n: F.call_function("luhn_check", n) == F.call_function("luhn_check", canonical))[0]
    script = F.when(canonical.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for alphabet, syllables in SYLLABLES.items():
        parts = [F.element_at(F.array(*map(F.lit, syllables)), F.conv(F.substring(noise, i, 1), 16, 10).cast("int") + 1)
                 for i in range(1, 6)]
        ending = F.when(gender == "male", ENDINGS[alphabet]["male"]).when(
            gender == "female", ENDINGS[alphabet]["female"]).otherwise(ENDINGS[alphabet][""])
        name = F.when(script == alphabet, F.concat(*parts, ending)).otherwise(name)
    return (F.when(kind == "email", F.concat(F.substring(letters, 1, 12), F.lit("@"), F.substring(letters, 13, 6), F.lit(".example.com")))
            .when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
            .when(kind == "card", card).when(kind == "name", name)
            .when(kind == "iban", F.concat(F.substring(canonical, 1, 2), digits.substr(F.lit(1), size - 2)))
            .otherwise(digits.substr(F.lit(1), size)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``kind, canonical`` (with ``gender``), different for each.

    No surrogate equals a value among the entities themselves.
    """
    real = entities.select("kind", F.col("canonical").alias("surrogate"))
    pending, settled = entities, None
    for attempt in range(MAX_DRAWS):
        drawn = cut_lineage(pending.withColumn("surrogate", draw(F.col("kind"), F.col("canonical"), F.col("gender"), key, attempt)))
        won = drawn.groupBy("kind", "surrogate").agg(F.min("canonical").alias("canonical")).join(real, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            won = won.join(settled, ["kind", "surrogate"], "left_anti").unionByName(settled)
        settled = cut_lineage(won.select("kind", "canonical", "surrogate"))
        pending = cut_lineage(drawn.drop("surrogate").join(settled, ["kind", "canonical"], "left_anti"))
        if pending.isEmpty():
            return settled
    raise RuntimeError(f"no free surrogate found for some entities in {MAX_DRAWS} draws")


def in_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate written like the mention it replaces: separators, country code and capitals."""
    country = F.regexp_extract(value, COUNTRY, 0)
    phone = F.concat(country, _refill(value.substr(F.length(country) + 1, F.length(value)), surrogate))
    spaced = F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda s, c: F.struct(
        F.concat(s["out"], F.when(c == " ", c).otherwise(surrogate.substr(s["at"], F.lit(1)))).alias("out"),
        (s["at"] + (c != " ").cast("int")).alias("at")), lambda s: s["out"])
    cased = F.when(value == F.upper(value), F.upper(surrogate)).when(kind == "name", F.initcap(surrogate)).otherwise(surrogate)
    return F.when(kind == "phone", phone).when(kind.isin("card", "id"), _refill(value, surrogate)).when(
        kind == "iban", spaced).otherwise(cased)


def replace_private(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced by its surrogate.

    Other columns, texts without entities and NULL texts stay as they are. Repeated rows are
    replaced alike; an empty table stays empty. The same ``key`` gives the same surrogates for
    the same set of entities; keep it secret.
    """
    text = F.col(text_col)
    found = cut_lineage(docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text_key"), mentions(text).alias("m")).where(
        F.size("m") > 0).select("_id", "_text_key", F.explode("m").alias("m")).select("_id", "_text_key", "m.*").distinct())
    entities = cut_lineage(found.groupBy("kind", "canonical").agg(F.max("gender").alias("gender")))
    named = found.join(small_lookup(assign_surrogates(entities, key), 200_000), ["kind", "canonical"])
    written = F.struct("place", in_format(F.col("value"), F.col("kind"), F.col("surrogate")).alias("new"))
    by_document = named.groupBy("_id", "_text_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), written)))["new"].alias("_new"),
        F.map_from_entries(F.collect_set(F.when(F.col("place").isNull(), F.struct("canonical", "surrogate")))).alias("_names"))
    joined = docs.withColumn("_key", F.xxhash64(text)).join(
        small_lookup(by_document, 200_000), F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text_key")), "left")
    filled = F.array_join(F.transform(F.split(text, ENTITY, -1), lambda gap, i: F.concat(
        F.when(F.size("_names") > 0, rename(gap, F.col("_names"))).otherwise(gap), F.coalesce(F.get(F.col("_new"), i), F.lit("")))), "")
    return joined.withColumn(text_col, F.when(F.col("_new").isNotNull(), filled).otherwise(text)).select(*docs.columns)
