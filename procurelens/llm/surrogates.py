"""Replace personal data in texts by consistent surrogates, with Spark expressions alone.

Every distinct entity gets one surrogate, drawn from a keyed hash: the same person,
address or number reads the same wherever it stands, and nobody without the key can
tell which original it was.  Surrogates keep kind and format: digits stay digits,
letters stay in their script and case, names keep the gender that the title gives.
Draws are checked against each other and against the originals, and drawn again
where two would meet, so different entities stay different.

Titles tell where persons are named.  Their full and family names are then replaced
in the whole text, with or without a title.  A family name has one surrogate, and a
given name one within its family, so "Mr. Paul Jones", "Paul Jones" and "Jones" agree.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from procurelens.llm.batches import settle

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Г-жа", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Sr", "Señor", "Г-н", "Господин")
FEMALE_NAMES = ("Ada", "Clara", "Elena", "Emma", "Ines", "Julia", "Laura", "Marta", "Nora", "Paula", "Sofia", "Vera")
MALE_NAMES = ("Adam", "Bruno", "David", "Felix", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Martin", "Oscar", "Simon")
FEMALE_NAMES_CYRILLIC = ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга")
MALE_NAMES_CYRILLIC = ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман")
SYLLABLES = ("ba", "do", "fe", "ga", "ko", "la", "mi", "no", "pe", "ri", "sa", "to", "va", "we", "zu", "len")
SYLLABLES_CYRILLIC = ("ба", "до", "фе", "га", "ко", "ла", "ми", "но", "пе", "ри", "са", "то", "ва", "зу", "ле", "ню")

TITLES = "|".join(FEMALE_TITLES + MALE_TITLES)
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++)?(?:-\p{Lu}\p{Ll}++)?"
#: Kinds in the order in which they are tried where a word begins.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?:\+\d{8,15}|(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,5}|0\d(?: \d\d){4})(?!\d)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "name": rf"(?:{TITLES})\.? {NAME}(?: {NAME})?",
}
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"
TITLE = rf"^({TITLES})\.? "
#: Kinds whose spellings differ in the separators between their letters and digits.
NUMBERS = ("card", "phone", "iban")
SEPARATORS = r"[^\p{L}\p{N}]"
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def kind_of(entity: Column) -> Column:
    """Which pattern an entity found by ``ANY`` belongs to."""
    found = F
    for kind, pattern in PATTERNS.items():
        found = found.when(entity.rlike(f"^(?:{pattern})$"), kind)
    return found.otherwise("name")


def canonical(entity: Column, kind: Column) -> Column:
    """Spellings of one entity agree: case and separators do not matter, and of a name the family counts."""
    return (
        F.when(kind.isin(*NUMBERS), F.upper(F.regexp_replace(entity, rf"(?!^\+){SEPARATORS}", "")))
        .when(kind == "name", F.lower(F.regexp_extract(entity, "[^ ]+$", 0)))
        .otherwise(F.lower(entity))
    )


def _stream(seed: Column, length: Column) -> Column:
    """Pseudo-random numbers of 0 to 65535, ``length`` of them at least."""
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(length / 16).cast("int")), lambda i: F.sha2(F.concat_ws("|", seed, i.cast("string")), 256))
    text = F.array_join(blocks, "")
    places = F.sequence(F.lit(0), length.cast("int"))
    return F.transform(places, lambda i: F.conv(F.substring(text, 4 * i + 1, F.lit(4)), 16, 10).cast("int"))


def _pick(options: tuple[str, ...], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _letter(first: str, count: int, number: Column) -> Column:
    return F.substring(F.lit("".join(chr(ord(first) + i) for i in range(count))), number % count + 1, F.lit(1))


def _formatted(value: Column, numbers: Column, hexadecimal: Column) -> Column:
    """Another text of the same format: every letter and digit gives way to one of its class."""

    def other(character: Column, i: Column) -> Column:
        number = F.get(numbers, i)
        return (
            F.when(character.rlike("[0-9]"), _letter("0", 10, number))
            .when(hexadecimal & character.rlike("[a-f]"), _letter("a", 6, number))
            .when(hexadecimal & character.rlike("[A-F]"), _letter("A", 6, number))
            .when(character.rlike(r"[а-яё]"), _letter("а", 32, number))
            .when(character.rlike(r"[А-ЯЁ]"), _letter("А", 32, number))
            .when(character.rlike(r"\p{Lu}"), _letter("A", 26, number))
            .when(character.rlike(r"\p{L}"), _letter("a", 26, number))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _laid_out(code: Column, entity: Column) -> Column:
    """The letters and digits of ``code`` between the separators of ``entity``."""
    code = F.regexp_replace(code, SEPARATORS, "")
    count = lambda text: F.length(F.regexp_replace(text, SEPARATORS, ""))

    def other(character: Column, i: Column) -> Column:
        place = count(F.substring(entity, F.lit(1), i + 1))
        return F.when(character.rlike(SEPARATORS), character).otherwise(F.substring(code, place, F.lit(1)))

    rest = F.substring(code, count(entity) + 1, F.length(code))
    return F.concat(F.array_join(F.transform(F.split(entity, ""), other), ""), rest)


def _syllables(numbers: Column, cyrillic: Column, count: int) -> Column:
    pick = lambda options: F.initcap(F.concat(*[_pick(options, F.get(numbers, F.lit(i))) for i in range(1, count + 1)]))
    return F.when(cyrillic, pick(SYLLABLES_CYRILLIC)).otherwise(pick(SYLLABLES))


def _given(numbers: Column, female: Column, cyrillic: Column, attempt: Column) -> Column:
    """A given name; from the fourth attempt on a double one, since there are few."""
    pick = lambda options: _pick(options, F.get(numbers, F.lit(0)))
    name = F.when(cyrillic, F.when(female, pick(FEMALE_NAMES_CYRILLIC)).otherwise(pick(MALE_NAMES_CYRILLIC)))
    name = name.otherwise(F.when(female, pick(FEMALE_NAMES)).otherwise(pick(MALE_NAMES)))
    return F.when(attempt < 4, name).otherwise(F.concat(name, F.lit("-"), _syllables(numbers, cyrillic, 4)))


def _numbers(key: str, kind: Column, name: Column, attempt: Column, length: Column) -> Column:
    return _stream(F.concat_ws("|", F.lit(key), kind, name, attempt.cast("string")), length + 8)


def draw(entity: Column, kind: Column, name: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity at the given attempt.

    Country codes and an address's last domain part stay.  Kind ``name`` is a family
    name, ``given`` a full name of which only the given part is drawn, as a man's: a
    woman's has the same place in its list.  From the eighth attempt on the surrogate
    grows by a part, so a crowded format cannot keep two entities from differing.
    """
    numbers = _numbers(key, kind, name, attempt, F.length(entity))
    number = lambda i: F.get(numbers, F.lit(i))
    head = F.when(kind == "phone", F.regexp_extract(entity, COUNTRY_CODE, 0))
    head = head.when(kind == "iban", F.substring(entity, 1, 2)).otherwise("")
    tail = F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]+$", 0))
    tail = tail.when(kind == "given", F.regexp_extract(entity, " [^ ]+$", 0)).otherwise("")
    body = F.substring(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(tail))
    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    ip = F.concat_ws(".", *[(number(i) % 254 + 1).cast("string") for i in range(4)])
    other = (
        F.when(kind == "ip", ip)
        .when(kind == "name", F.when(attempt < 2, _syllables(numbers, cyrillic, 4)).otherwise(_syllables(numbers, cyrillic, 6)))
        .when(kind == "given", _given(numbers, F.lit(False), cyrillic, attempt))
        .otherwise(_formatted(body, numbers, kind == "secret"))
    )
    return F.concat(head, other, F.when(attempt >= 8, attempt.cast("string")).otherwise(""), tail)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and its ``surrogate`` for every distinct text in column ``entity``.

    A full name needs its title, which gives the gender; a family name does not.
    Spellings of one entity share the draw.  Where the draws of two entities meet,
    or one meets an original, the later one by hash draws again.
    """
    kind = kind_of(F.col("entity"))
    known = entities.distinct().withColumn("kind", kind).withColumn("name", canonical(F.col("entity"), F.col("kind")))
    full = F.lower(F.regexp_replace("entity", TITLE, ""))
    known = known.withColumn("full", F.when(F.col("kind") == "name", full).otherwise(F.col("name")))
    persons = known.where((F.col("kind") == "name") & F.col("full").contains(" "))
    drawn_apart = known.unionByName(persons.withColumns({"kind": F.lit("given"), "name": F.col("full")}))
    # Numbers are drawn without separators, so all their spellings get the same letters and digits.
    spelling = F.when(F.col("kind").isin(*NUMBERS, "name", "given"), F.col("name")).otherwise(F.min("entity"))
    # Entities are few bytes but take long to draw, so they are dealt to a fixed number of tasks.
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    people = settle(drawn_apart.groupBy("kind", "name").agg(spelling.alias("spelling")).repartition(tasks, "kind", "name"))
    waiting, done = people.withColumn("attempt", F.lit(0)), None
    originals = people.select("kind", F.col("name").alias("drawn"))
    while True:
        drawn = waiting.withColumn("surrogate", draw(F.col("spelling"), F.col("kind"), F.col("name"), key, F.col("attempt")))
        drawn = drawn.withColumn("drawn", canonical(F.col("surrogate"), F.col("kind"))).withColumn("fresh", F.lit(1))
        taken = drawn if done is None else drawn.unionByName(done.withColumn("fresh", F.lit(0)))
        first = Window.partitionBy("kind", "drawn").orderBy("fresh", F.xxhash64("name"), "name")
        met = originals.withColumn("original", F.lit(True))
        ranked = settle(taken.withColumn("place", F.row_number().over(first)).join(met, ["kind", "drawn"], "left"))
        clash = (F.col("place") > 1) | F.col("original").isNotNull()
        columns = ["kind", "name", "spelling", "attempt"]
        done = ranked.where(~clash).select(*columns, "surrogate", "drawn")
        waiting = ranked.where(clash).select("kind", "name", "spelling", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            break
    chosen = done.select("kind", "name", "spelling", "attempt", "surrogate")
    given = chosen.where(F.col("kind") == "given").select(F.col("name").alias("full"), F.col("attempt").alias("given_attempt"))
    joined = known.join(chosen, ["kind", "name"]).join(given, "full", "left").repartition(tasks, "entity")
    # Other spellings get the same letters and digits in their own format.
    spelled = F.when(F.col("kind").isin(*NUMBERS), _laid_out(F.col("surrogate"), F.col("entity")))
    title, tried = F.regexp_extract("entity", TITLE, 0), F.col("given_attempt")
    female = F.regexp_extract("entity", TITLE, 1).isin(*FEMALE_TITLES)
    numbers = _numbers(key, F.lit("given"), F.col("full"), tried, F.length("full"))
    first_name = F.concat(_given(numbers, female, F.col("full").rlike(r"\p{IsCyrillic}"), tried), F.when(tried >= 8, tried.cast("string")).otherwise(""), F.lit(" "))
    spelled = spelled.when(F.col("kind") == "name", F.concat(title, F.when(tried.isNotNull(), first_name).otherwise(""), "surrogate"))
    spelled = spelled.when(F.col("entity") == F.col("spelling"), F.col("surrogate"))
    spelled = spelled.otherwise(draw(F.col("entity"), F.col("kind"), F.col("name"), key, F.col("attempt")))
    return joined.select("entity", spelled.alias("surrogate"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the session setting ``procurelens.surrogate.key``, or else a new random one.

    Whoever has the key can recompute which original a surrogate stands for, so none is
    built in.  With a random key surrogates agree within one run only.
    """
    return spark.conf.get("procurelens.surrogate.key", None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_column`` and a new column ``n_replaced``.

    Nulls stay null, with zero replaced; texts without personal data are unchanged.
    Repeated rows and rows of equal texts get equal results.  All other columns stay.
    """
    text, found, people, pattern = F.col(text_column), "_found", "_people", "_pattern"
    marked = docs.withColumn(found, F.coalesce(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), F.array().cast("array<string>")))
    clean = marked.where(F.size(found) == 0).drop(found).withColumn("n_replaced", F.lit(0))
    held = marked.where(F.size(found) > 0).withColumn(people, F.filter(found, lambda x: x.rlike(TITLE)))
    names = F.transform(people, lambda x: F.regexp_replace(x, TITLE, ""))
    names = F.array_union(names, F.transform(names, lambda x: F.regexp_extract(x, "[^ ]+$", 0)))
    # In falling order a longer name comes before those that it begins with.
    named = F.concat(F.lit(ANY[:-1] + "|(?:"), F.array_join(F.sort_array(names, False), "|"), F.lit(r")(?![\p{L}\p{N}]))"))
    held = held.withColumn(pattern, F.when(F.size(people) > 0, named))
    again = F.when(F.col(pattern).isNotNull(), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.col(found))
    held = settle(held.withColumn(found, again).drop(people))
    places = held.select(found).distinct().withColumn(people, F.filter(found, lambda x: x.rlike(TITLE)))
    places = places.select(found, people, F.posexplode(found).alias("_place", "_text"))
    # A full name without title is looked up with the one that it has elsewhere in the text.
    titled = F.get(F.filter(people, lambda x: F.regexp_replace(x, TITLE, "") == F.col("_text")), F.lit(0))
    titled = F.when((F.size(people) > 0) & ~F.col("_text").rlike(TITLE), titled)
    places = places.select(found, "_place", "_text", F.coalesce(titled, "_text").alias("entity"))
    table = surrogate_table(places.select("entity"), key)
    surrogate = F.when(F.col("entity") == F.col("_text"), F.col("surrogate")).otherwise(F.regexp_replace("surrogate", TITLE, ""))
    other = places.join(table, "entity").withColumn("surrogate", surrogate).groupBy(found)
    other = other.agg(F.transform(F.sort_array(F.collect_list(F.struct("_place", "surrogate"))), lambda x: x["surrogate"]).alias("_other"))
    parts = F.when(F.col(pattern).isNotNull(), F.split(text, F.col(pattern), -1)).otherwise(F.split(text, ANY, -1))
    rebuilt = F.array_join(F.flatten(F.transform(parts, lambda p, i: F.array(p, F.coalesce(F.get("_other", i), F.lit(""))))), "")
    changed = held.join(other, found).withColumns({text_column: rebuilt, "n_replaced": F.size("_other")})
    return clean.unionByName(changed.drop(found, pattern, "_other"))
