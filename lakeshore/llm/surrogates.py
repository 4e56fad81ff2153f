"""Personal data in text, replaced by surrogates.

E-mail addresses, telephone, card, account and social-security numbers, network
addresses and names after a title are detected; the words of such a name are then
also replaced wherever else they stand in that text. Each value gets a replacement
derived from a secret key and itself, so it keeps one surrogate in all documents and
spellings. Given and family names are values of their own, which lets a person be
followed from "Mrs. Ana Lopez" to "Lopez". Replacements keep the type, the format, the script and
the gender that a title gives. Surrogates are checked over the whole corpus: where
two values would get the same one, or one that really occurs, the later values are
derived again.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.spans import match_texts
from lakeshore.session import checkpoint_root

#: One name: Lopez, LOPEZ, McDonald or O'Brien, but not the 's after it.
NAME = r"\p{Lu}(?:\p{L}|['’](?=\p{Lu}))++"
#: Small words within a name, which stay as they are.
PARTICLE = r"(?:(?:de|del|della|da|di|du|la|las|los|le|van|von|der|den|zu|y) )"
#: Names after a title, at most seven of them.
NAMES = rf"{PARTICLE}{{0,3}}+{NAME}(?:[ -]{PARTICLE}{{0,3}}+{NAME}){{0,6}}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Dra|Госпожа|госпожа|Κυρία|κυρία)"
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин|господин|Κύριος|κύριος)"
ANYONE = r"(?:Dr|Doctor|Prof|Professor|Доктор|доктор)"
TITLES = rf"(?:{FEMALE}|{MALE}|{ANYONE})"
#: Patterns by type, in the order in which they are tried at one place. Repeated groups
#: never give back what they took, so texts of any length can be searched. An e-mail
#: address has at most 64 characters before the sign and 253 after it.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?![A-Za-z0-9.-]{254})(?:[A-Za-z0-9-]++\.(?=[A-Za-z0-9]))++[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "address": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "card": r"(?<![\w.+-])[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})(?![\w-])",
    "security": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "person": rf"(?<!\p{{L}}){TITLES}\.? {NAMES}",
}
ANY = "|".join(PATTERNS.values())
#: What stays in front of a replaced name or telephone number.
TITLE = rf"^{TITLES}\.? "
COUNTRY = r"^\+\d{1,3}(?=[ .(-])"
#: Every detected text holds one of these, which are quick to look for.
SIGNS = ("@", "Mr", "Ms", "Miss", "Mme", "Madame", "Monsieur", "Frau", "Herr", "Señor", "Sr", "Dr", "Doctor", "Prof",
         "осподин", "оспожа", "октор", "υρία", "ύριος")

#: Given names for surrogates, by script and gender.
GIVEN = {
    ("latin", "f"): "Anna Clara Diana Elena Helena Irene Julia Laura Maria Nora Sofia Vera",
    ("latin", "m"): "Adrian Bruno Daniel Felix Hugo Ivan Leo Martin Oscar Paul Simon Victor",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Полина София Таисия Юлия",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Лев Максим Олег Павел Роман",
    ("greek", "f"): "Άννα Δάφνη Ελένη Ζωή Ιωάννα Κατερίνα Λυδία Μαρία Νίκη Σοφία Φωτεινή Χλόη",
    ("greek", "m"): "Αλέξης Γιώργος Δημήτρης Ηλίας Θωμάς Κώστας Λουκάς Μάρκος Νίκος Πέτρος Σπύρος Χάρης",
}
#: Syllables of family names, by script.
SYLLABLES = {
    "latin": "bar bel bor dal den dor fal fen gar gol hal hin kar kel lan lor mar mil nor pel ran rov sal sen tal tor ven vil wal zan",
    "greek": "βαλ βελ γαρ γελ δαλ δορ ζαν θελ καλ κορ λαν λορ μαλ μιλ ναρ νελ παλ περ ραν ροκ σαλ σεν ταλ τορ φαλ φιλ χαλ χορ ψαλ ψιλ",
    "cyrillic": "бар бел бор вал вен гар гол дал дор жар зан кал кор лан лор мар мил нор пел ран сал сен тал тор фал хан чер шан юр яр",
}


def kind_of(entity: Column) -> Column:
    """The first type whose pattern covers the whole of a detected text; null for
    long numbers that lack a card's check digit."""
    kinds = F.coalesce(*(F.when(entity.rlike(rf"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()))
    is_card = _check_sum(F.regexp_replace(entity, "[^0-9]", "")) % 10 == 0
    return F.when((kinds != "card") | is_card, kinds)


def canonical(kind: Column, entity: Column) -> Column:
    """One spelling for all ways to write a value: lower case for addresses, digits
    alone for numbers. Names have ``name_parts`` instead."""
    return (F.when(kind == "email", F.lower(entity)).when(kind == "address", entity)
            .when(kind == "account", F.regexp_replace(entity, " ", ""))
            .otherwise(F.regexp_replace(F.regexp_replace(entity, COUNTRY, ""), "[^0-9]", "")))


def name_parts(entity: Column) -> Column:
    """The words of a name after a title, as an array of ``(kind, value, word)``.

    The first of several names is a given name, whose value starts with the gender if
    the title gives one; the others are family names. Both halves of a hyphenated name
    are of one kind, and small words such as "de la" are no names.
    """
    gender = F.when(entity.rlike(rf"^{FEMALE}"), "f:").when(entity.rlike(rf"^{MALE}"), "m:").otherwise("n:")
    names = F.split(F.regexp_replace(entity, TITLE, ""), " ")

    def halves(name: Column, i: Column) -> Column:
        given = (i == 0) & (F.size(names) > 1)
        return F.transform(F.regexp_extract_all(name, F.lit(NAME), F.lit(0)), lambda word: F.struct(
            F.when(given, "given").otherwise("family").alias("kind"),
            F.concat(F.when(given, gender).otherwise(""), F.lower(word)).alias("value"), word.alias("word")))
    return F.flatten(F.transform(names, halves))


def mention_pattern(names: Column) -> Column:
    """``ANY``, or a run of the words in ``names`` that is no part of an e-mail address."""
    word = F.concat(F.lit(r"(?![A-Za-z0-9._%+-]{0,64}+@)(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})"), word, F.lit("(?:[ -]"), word, F.lit("){0,6}+"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _byte_values(digest: Column) -> Column:
    """The 64 bytes of a hexadecimal digest as an array of numbers."""
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.conv(F.substring(digest, i * 2 + 1, F.lit(2)), 16, 10).cast("int"))


def _byte(drawn: Column, i: Column) -> Column:
    return F.get(drawn, i % 64)


def _letters(value: Column, drawn: Column) -> Column:
    """Each letter or digit of ``value`` replaced by one of its own kind. A first digit is not 0."""
    def swapped(char: Column, i: Column) -> Column:
        byte = _byte(drawn, i)
        return (F.when(char.rlike("[0-9]"), F.when(i == 0, byte % 9 + 1).otherwise(byte % 10).cast("string"))
                .when(char.rlike("[a-z]"), F.char(byte % 26 + 97)).when(char.rlike("[A-Z]"), F.char(byte % 26 + 65))
                .otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), swapped), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a card number."""
    def weighed(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + b)


def _name(kind: Column, value: Column, drawn: Column, attempt: Column) -> Column:
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    by_chance = F.when(_byte(drawn, F.lit(60)) % 2 == 0, "f").otherwise("m")
    gender = F.when(value.startswith("n:"), by_chance).otherwise(F.substring(value, 1, 1))

    def listed(words: dict[str, str], name: Column) -> Column:
        return F.split(F.element_at(F.create_map(*[F.lit(text) for entry in words.items() for text in entry]), name), " ")

    def pick(words: Column, i: Column) -> Column:
        return F.get(words, _byte(drawn, i) % F.size(words))

    given = listed({f"{script} {gender}": names for (script, gender), names in GIVEN.items()}, F.concat_ws(" ", script, gender))
    # Later attempts make double names, as there are few single ones.
    first = F.array_join(F.array_distinct(F.transform(F.sequence(F.lit(0), attempt), lambda i: pick(given, i))), "-")
    parts = F.transform(F.sequence(F.lit(1), 3 + F.floor(attempt / 4).cast("int")), lambda i: pick(listed(SYLLABLES, script), i))
    ending = F.when(value.endswith("а"), "а").otherwise("")
    return F.when(kind == "given", first).otherwise(F.concat(F.initcap(F.array_join(parts, "")), ending))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """Replacement of a canonical value; another ``attempt`` gives another one."""
    def numbered(swapped: Column, drawn: Column) -> Column:
        domain = F.regexp_extract(value, r"\.[^.]*$", 0)
        host = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_byte(drawn, i) % 254 + 1).cast("string")), ".")
        body = F.substring(swapped, F.lit(1), F.length(swapped) - 1)
        check = (F.lit(10) - _check_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return (F.when(kind == "email", F.concat(F.substring(swapped, F.lit(1), F.length(value) - F.length(domain)), domain))
                .when(kind == "address", host)
                .when(kind == "card", F.concat(body, check.cast("string"))).otherwise(swapped))

    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), value), 512)
    return _bound(_bound(digest, _byte_values), lambda drawn: F.when(
        kind.isin("given", "family"), _name(kind, value, drawn, attempt)).otherwise(
            _bound(_letters(value, drawn), lambda swapped: numbered(swapped, drawn))))


def in_format(kind: Column, entity: Column, replacement: Column) -> Column:
    """A surrogate written as the detected text was: same punctuation, spacing and capitals."""
    signs = F.split(F.when(kind == "email", replacement).otherwise(F.regexp_replace(replacement, "[^A-Za-z0-9]", "")), "")

    def step(state: Column, char: Column) -> Column:
        used = (kind == "email") | char.rlike("[A-Za-z0-9]")
        sign = F.get(signs, state["at"])
        sign = F.when(char.rlike("[A-Z]"), F.upper(sign)).otherwise(sign)
        return F.struct((state["at"] + used.cast("int")).alias("at"),
                        F.concat(state["out"], F.when(used, sign).otherwise(char)).alias("out"))

    country = F.when(kind == "phone", F.regexp_extract(entity, COUNTRY, 0)).otherwise("")
    start = F.struct(F.lit(0).alias("at"), country.alias("out"))
    rest = F.substring(entity, F.length(country) + 1, F.length(entity))
    return F.when(kind == "address", replacement).otherwise(F.aggregate(F.split(rest, ""), start, step)["out"])


def repeated_attempts(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the values that cannot keep their first surrogate.

    Two values with one surrogate would merge two people, and a surrogate that is
    itself a value of the corpus would point to a third, so the check covers all
    distinct values. It ends when no surrogate occurs twice.
    """
    state = values.select("kind", "value", F.lit(0).alias("attempt")).distinct().checkpoint()
    while True:
        drawn = F.lower(surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        taken = state.select("kind", "value", drawn.alias("name"), F.lit(1).alias("drawn")).union(
            state.select("kind", "value", F.lower(F.regexp_replace("value", "^[fmn]:", "")), F.lit(0)))
        # A real value owns its name before any surrogate does, then the first value that drew it.
        owner = F.min(F.struct("drawn", "value")).over(Window.partitionBy("kind", "name"))
        clashing = (taken.withColumn("owner", owner).where("drawn = 1 and (owner.drawn = 0 or owner.value <> value)")
                    .select("kind", "value").checkpoint())
        if clashing.isEmpty():
            return state.where("attempt > 0")
        state = state.join(clashing.withColumn("again", F.lit(1)), ["kind", "value"], "left").select(
            "kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")).checkpoint()


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", broadcast_rows: int = 200_000) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``replaced``, the types of
    the replaced values in order.

    Equal values of one type get equal surrogates, different values different ones.
    In a text with titled names, their words count as names in all other places too,
    as long as they are spelt with the same capitals and ending. People who are never
    named with a title are not found.
    A null text stays null and replaces nothing; text around the values is
    untouched. Columns named ``replaced`` or starting with ``_pii_`` are replaced or
    dropped. Keep ``key`` secret: with it, guesses of a value can be checked.
    """
    checkpoint_root(docs.sparkSession)
    likely = F.col(text).rlike("[0-9]")
    for sign in SIGNS:
        likely |= F.col(text).contains(sign)
    none = F.array().cast("array<string>")
    rows = docs.drop("replaced").withColumn("_pii_found", F.when(likely, match_texts(F.col(text), ANY)).otherwise(none))
    titled = F.filter("_pii_found", lambda e: e.rlike(TITLE))
    # Sorted, so that a word which is both counts as a family name where it stands alone.
    rows = rows.withColumn("_pii_names", F.when(F.size(titled) > 0, F.array_sort(F.array_distinct(
        F.flatten(F.transform(titled, name_parts))))))
    rows = rows.withColumn("_pii_pattern", F.when(
        F.col("_pii_names").isNotNull(), mention_pattern(F.array_distinct(F.col("_pii_names.word")))))
    rows = rows.withColumn("_pii_found", F.when(F.col("_pii_pattern").isNotNull(), F.regexp_extract_all(
        F.col(text), F.col("_pii_pattern"), F.lit(0))).otherwise(F.col("_pii_found")))

    def mentioned(entity: Column) -> Column:
        return F.transform(F.split(entity, "[ -]"), lambda word: F.get(
            F.filter("_pii_names", lambda name: name["word"] == word), F.lit(0)))

    def parts(kind: Column, entity: Column) -> Column:
        return (F.when(kind != "person", F.array(F.struct(
                    kind.alias("kind"), canonical(kind, entity).alias("value"), entity.alias("word"))))
                .when(entity.rlike(TITLE), name_parts(entity)).otherwise(mentioned(entity)))

    def kind_here(entity: Column) -> Column:
        bare = F.col("_pii_names").isNotNull() & entity.rlike(rf"^{NAME}(?:[ -]{NAME})*+$")
        return F.when(bare, "person").otherwise(kind_of(entity))

    def name_of(part: Column) -> Column:
        return F.concat_ws(":", part["kind"], part["value"])

    typed = F.transform("_pii_found", lambda e: F.struct(kind_here(e).alias("kind"), e.alias("entity")))
    typed = F.transform(typed, lambda e: F.struct(
        e["kind"].alias("kind"), e["entity"].alias("entity"), parts(e["kind"], e["entity"]).alias("parts")))
    rows = rows.withColumn("_pii_typed", F.when(F.size("_pii_found") > 0, typed))

    # A plain explode would have a filter on its input, which Spark moves down to the scan
    # together with the whole search.
    values = rows.select(F.xxhash64(text).alias("_pii_row"), F.explode_outer("_pii_typed").alias("e")).where("e.kind is not null").select(
        "_pii_row", F.explode_outer("e.parts").alias("e")).select("_pii_row", "e.kind", "e.value").distinct().checkpoint()
    again = repeated_attempts(values, key)
    entries = F.struct(F.concat_ws(":", "kind", "value").alias("name"), "attempt")
    by_row = (values.join(again, ["kind", "value"]).groupBy("_pii_row")
              .agg(F.map_from_entries(F.collect_set(entries)).alias("_pii_again")).checkpoint())
    number = by_row.count()
    if number:
        rows = rows.withColumn("_pii_row", F.xxhash64(text)).join(
            F.broadcast(by_row) if number <= broadcast_rows else by_row, "_pii_row", "left")
    else:
        rows = rows.withColumn("_pii_again", F.lit(None).cast("map<string,int>"))

    def drawn(name: Column) -> Column:
        kind = F.substring_index(name, ":", 1)
        attempt = F.coalesce(F.element_at("_pii_again", name), F.lit(0))
        return surrogate(kind, F.substring(name, F.length(kind) + 2, F.length(name)), attempt, key)

    # Each value is replaced once, however often a text repeats it.
    rows = rows.withColumn("_pii_values", F.array_distinct(F.transform(F.flatten(F.transform(
        F.filter("_pii_typed", lambda e: e["kind"].isNotNull()), lambda e: e["parts"])), name_of)))
    rows = rows.withColumn("_pii_new", F.map_from_arrays("_pii_values", F.transform("_pii_values", drawn)))

    def replacement(part: Column) -> Column:
        return F.element_at("_pii_new", name_of(part))

    def in_capitals(part: Column) -> Column:
        return F.when(part["word"] == F.upper(part["word"]), F.upper(replacement(part))).otherwise(replacement(part))

    def renamed(e: Column) -> Column:
        title = F.regexp_extract(e["entity"], TITLE, 0)
        gaps = F.split(F.substring(e["entity"], F.length(title) + 1, F.length(e["entity"])), NAME, -1)
        return F.concat(title, F.array_join(F.zip_with(
            gaps, F.transform(e["parts"], in_capitals), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""))

    def written(e: Column) -> Column:
        return (F.when(e["kind"].isNull(), e["entity"]).when(e["kind"] == "person", renamed(e))
                .otherwise(in_format(e["kind"], e["entity"], replacement(F.get(e["parts"], F.lit(0))))))

    gaps = F.when(F.col("_pii_pattern").isNotNull(), F.split(text, F.col("_pii_pattern"), -1)).otherwise(F.split(text, ANY, -1))
    pieces = F.zip_with(gaps, F.transform("_pii_typed", written), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return (rows.withColumn(text, F.when(F.size("_pii_found") > 0, F.array_join(pieces, "")).otherwise(F.col(text)))
            .withColumn("replaced", F.coalesce(F.array_compact(F.transform("_pii_typed", lambda e: e["kind"])), none))
            .drop("_pii_found", "_pii_names", "_pii_pattern", "_pii_typed", "_pii_again", "_pii_row", "_pii_values", "_pii_new"))


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``lakeshore.surrogate.key``, or else a new random one,
    with which surrogates agree within one run only."""
    return spark.conf.get("lakeshore.surrogate.key", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for personal data, and the number of each type replaced."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def number(kind: str) -> Column:
        return F.size(F.filter("replaced", lambda k: k == kind)).alias(f"n_{kind}")

    return replace_personal_data(docs, key or session_key(spark)).select("doc_id", *map(number, PATTERNS), "text")
