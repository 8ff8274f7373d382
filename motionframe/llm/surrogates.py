"""Personal data and secrets replaced by consistent stand-ins.

Each kind of entity gets a stand-in of its own kind and format: digits stay
digits in the same places, capital letters stay capital, a name keeps its
title, and its given name is replaced by one of the same gender and script.
People are found by their titles, and then wherever the same text names them.
Stand-ins come from a keyed hash, so an entity has the same one everywhere,
also where it is written differently, and cannot be told without the key.
Before any text changes, all stand-ins are checked: no two entities share one,
and none is itself an entity of the corpus.

Everything is DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionframe.llm.tables import read_table, written

#: Titles by the gender they tell, in English, German, French, Spanish and Russian.
FEMALE = "Mrs Ms Miss Lady Frau Fräulein Mme Madame Mlle Mademoiselle Señora Sra Señorita Srta Doña Dra Doctora Profesora Госпожа госпожа".split()
MALE = "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин".split() + [r"M(?=\.)"]
#: Titles that tell no gender.
NEUTRAL = "Mx Dr Doctor Doktor Docteur Prof Professor Professeur Profesor Доктор доктор Профессор профессор".split()
#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Julia Laura Lena Maria Nina Nora Paula Rosa Sara Sofia Vera Alma".split(),
    ("latin", "m"): "Adam Anton Bruno Daniel David Felix Hugo Jonas Leo Lucas Marco Martin Oscar Paul Simon Victor".split(),
    ("latin", "n"): "Alex Ariel Charlie Chris Dominique Jamie Jona Kim Luca Maxime Morgan Noa Robin Sam Sascha Toni".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Инна Ирина Лидия Мария Нина Ольга Софья Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Лев Максим Олег Павел Юрий".split(),
    ("cyrillic", "n"): "Валя Женя Мика Паша Саша Слава Тоша Шура".split(),
}
#: Syllables of made-up names.
SYLLABLES = {"latin": "bar del fan gor hol kem lin mor nel pas ran sol tam vel wen zor".split(), "cyrillic": "бар вел гор дон зор кам лин мор нел пас ран сол там фел хол шин".split()}

# Groups that repeat without a limit do so possessively (++, *+): Java takes other ones by recursion, and a very long
# run would exhaust the stack.
#: One title or several, and initials.
_TITLE = rf"(?<![\p{{L}}\p{{N}}_])(?:(?:{'|'.join(FEMALE + MALE + NEUTRAL)})\.? )++(?:\p{{Lu}}\. ?)*+"
#: A part of a name, without the ending of a possessive.
_NAME = r"(?=\p{Lu}['\p{L}-])\p{Lu}\p{L}*(?:['-](?!s(?!\p{L}))\p{L}+)*+"
#: International account numbers: groups of four, the last one shorter in most countries.  A short group of letters alone
#: belongs to the number only in those of Mauritius and the Seychelles, which end in a currency.
_IBAN = (
    r"(?:MU|SC)\d{2}(?: ?[A-Z0-9]{4}){6} ?[A-Z]{2,3}"
    r"|[A-Z]{2}\d{2}(?=(?: ?[A-Z0-9]){11})(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?"
)
_PHONES = [
    r"(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{2}[ .-]?\d{2}",
    # with a country code: numbers of known length first, so that a figure after them stays
    r"\+(?:[17]|44)(?: ?\(0\))?(?:[ ./-]?\d){10}",
    r"\+3[34](?: ?\(0\))?(?:[ ./-]?\d){9}",
    r"\+\d{1,3}(?: ?\(0\))?(?:[ ./-]?\d){6,12}",
    # North America; Russia
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"8[ -]\d{3}[ -]\d{3}[ -]\d{2}[ -]?\d{2}",
    # France; Britain and Germany; Spain
    *(rf"0[1-9](?:{mark}\d{{2}}){{4}}" for mark in (" ", r"\.", "-")),
    r"\(?0\d{1,4}(?:\) ?|[ /-])\d{3,4} ?\d{3,4}",
    r"[679]\d{2}(?: \d{3}){2}|[679]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}",
    r"\d{10,12}",
]
#: Kinds of entities in order of precedence, as Java patterns.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # a run without letters and digits is a blank to fill in
    "secret": r"(?<=(?i:token|key|secret|password|passwd|pwd)[\"']?\s?[=:]\s?[\"']?)(?=[+/_-]*+[A-Za-z0-9])[A-Za-z0-9+/_-]{8,}+=*",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "account": rf"(?<!\w)(?:{_IBAN}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{13,19}}|\d{{3}}-\d{{2}}-\d{{4}})(?!\w)",
    "phone": rf"(?<!\w)(?:{'|'.join(_PHONES)})(?!\w)",
    "name": rf"{_TITLE}{_NAME}(?: {_NAME})?",
}
ANY = "|".join(KINDS.values())
#: What every entity contains; texts without it are not searched.
HINT = rf"[0-9@]|{_TITLE}|(?i:token|key|secret|password|passwd|pwd)[\"']?\s?[=:]"


def _pick(values: list[str], random: Column, at: int) -> Column:
    """One of ``values`` by four hexadecimal digits of ``random``."""
    number = F.conv(F.substring(random, 4 * at + 1, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def _canonical_name(word: Column) -> Column:
    return F.initcap(F.lower(word))


def _named(entity: Column) -> Column:
    """A titled name as (kind, as written, canonical) parts."""
    words = F.split(F.regexp_replace(entity, "^" + _TITLE, ""), " ")
    title = F.regexp_extract(entity, "^" + _TITLE, 0)
    told = lambda titles: title.rlike(rf"(?<!\p{{L}})(?:{'|'.join(titles)})(?!\p{{L}})")
    gender = F.when(told(FEMALE), "f").when(told(MALE), "m").otherwise("n")

    def part(word: Column, at: Column) -> Column:
        script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        role = F.when((F.size(words) > 1) & (at == 0), gender).otherwise("surname")
        return F.struct(F.concat_ws("-", F.lit("name"), script, role).alias("kind"), word.alias("written"), _canonical_name(word).alias("canonical"))

    return F.transform(words, part)


def _people() -> Column:
    """Parts of all titled names in ``text``."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all("text", F.lit(KINDS["name"]), F.lit(0)), _named))))


def _searched(people: Column) -> Column:
    """The pattern of all entities in a text that names ``people``, who count there without a title too."""
    words = F.array_distinct(F.flatten(F.transform(people, lambda p: F.array(p["written"], F.upper(p["written"])))))
    one = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.when(F.size(people) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}_])"), one, F.lit("(?: "), one, F.lit(")*+"))).otherwise(F.lit(ANY))


def _parts() -> Column:
    """An entity as (kind, as written, canonical) parts; only names have several."""
    entity, people = F.col("entity"), F.col("people")
    kind = reduce(lambda rest, k: F.when(entity.rlike(rf"^(?:{KINDS[k]})\z"), k).otherwise(rest), [k for k in reversed(KINDS) if k != "secret"], F.lit("secret"))
    compact = F.upper(F.regexp_replace(entity, r"[^0-9A-Za-z]", ""))
    canonical = F.when(kind == "email", F.lower(entity)).when(kind.isin("account", "phone"), compact).otherwise(entity)
    whole = F.array(F.struct(kind.alias("kind"), entity.alias("written"), canonical.alias("canonical")))
    words = F.split(entity, " ")
    known = lambda word: F.filter(people, lambda p: p["canonical"] == _canonical_name(word))
    untitled = F.transform(words, lambda w: F.struct(known(w)[0]["kind"].alias("kind"), w.alias("written"), _canonical_name(w).alias("canonical")))
    return F.when(kind == "name", _named(entity)).when((F.size(people) > 0) & F.forall(words, lambda w: F.size(known(w)) > 0), untitled).otherwise(whole)


def _stand_in(key: str, attempt: int) -> Column:
    """A stand-in for ``canonical`` of ``kind``; later attempts have more to choose from, so that one succeeds."""
    kind, canonical = F.col("kind"), F.col("canonical")
    random = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, canonical, F.lit(str(attempt))), 512)
    digits, letters = F.translate(random, "abcdef", "012345"), F.translate(random, "0123456789", "ghijklmnop")
    more = min(attempt, 25)
    extra = max(0, more - 5)  # characters added once a format seems to have no free stand-in
    hexadecimal = canonical.rlike(r"^[0-9a-fA-F]+\z")

    def alike(text: Column, keep: int) -> Column:
        """Another character of the same class in each place after the first ``keep``."""

        def one(c: Column, i: Column) -> Column:
            at = i % 120 + 1
            letter = F.when(hexadecimal, F.translate(F.substr(random, at, F.lit(1)), "0123456789", "abcdefabcd")).otherwise(F.substr(letters, at, F.lit(1)))
            return (
                F.when(i < keep, c)
                .when(c.rlike("[0-9]"), F.substr(digits, at, F.lit(1)))
                .when(c.rlike("[a-z]"), letter)
                .when(c.rlike("[A-Z]"), F.upper(letter))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(text, ""), one), "")

    octets = [F.conv(F.substring(random, 2 * k + 1, 2), 16, 10).cast("int") for k in range(4)]
    made = (
        # 240 to 254 is reserved, so no such address is anyone's
        F.when(kind == "ip", F.concat_ws(".", *(c.cast("string") for c in (octets[0] % 15 + 240, *octets[1:]))))
        .when(kind == "email", F.concat(alike(F.substring_index(canonical, "@", 1), 0), F.substring(letters, 75, 2 * more), F.lit("@"), F.lit("example.org")))
        .when(kind.isin("account", "phone"), F.concat(alike(canonical, 1), F.substring(digits, 101, extra)))
        .when(kind == "secret", F.concat(alike(canonical, 0), F.substring(letters, 101, extra)))
    )
    for script, syllables in SYLLABLES.items():
        surname = F.initcap(F.concat(*(_pick(syllables, random, k) for k in range(3 + more))))
        made = made.when(kind == f"name-{script}-surname", surname)
        for gender in "fmn":
            given = _pick(GIVEN[script, gender], random, 0)
            if more:  # a compound name, once the single ones are taken
                given = F.concat_ws("-", given, *(_pick(GIVEN[script, gender], random, k) for k in range(1, 1 + more)))
            made = made.when(kind == f"name-{script}-{gender}", given)
    return made


def assign(entities: DataFrame, key: str) -> DataFrame:
    """Distinct stand-ins for distinct (kind, canonical) rows, none of which is an entity itself."""
    entities = written(entities.distinct(), "entities")
    real = entities.select("kind", F.col("canonical").alias("stand_in"))
    waiting, done, attempt = entities, None, 0
    while True:
        tried = waiting.withColumn("stand_in", _stand_in(key, attempt))
        free = tried.join(real if done is None else real.unionAll(done.select("kind", "stand_in")), ["kind", "stand_in"], "left_anti")
        won = free.groupBy("kind", "stand_in").agg(F.min("canonical").alias("canonical"))
        won = won.select("kind", "canonical", "stand_in")
        done = written(won if done is None else done.unionAll(won), "stand-ins")
        waiting = entities.join(done, ["kind", "canonical"], "left_anti")
        if waiting.isEmpty():
            return done
        attempt += 1


def _as_written() -> Column:
    """The stand-in in the format of the part it replaces."""
    template, stand_in = F.col("written"), F.col("stand_in")
    before = lambda i: F.length(F.regexp_replace(F.substr(template, F.lit(1), i), r"[^0-9A-Za-z]", ""))
    placed = F.array_join(
        F.transform(F.split(template, ""), lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substr(stand_in, before(i) + 1, F.lit(1))).otherwise(c)), ""
    )
    longer = F.substr(stand_in, F.length(F.regexp_replace(template, r"[^0-9A-Za-z]", "")) + 1)
    placed = F.concat(placed, longer)
    shouted = (F.upper(template) == template) & template.rlike(r"\p{L}")
    return F.when(F.col("kind").isin("account", "phone"), placed).when(F.col("kind").isin("ip", "secret"), stand_in).when(shouted, F.upper(stand_in)).otherwise(stand_in)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with stand-ins in ``text``, and n_replaced, the entities replaced.

    ``doc_id`` must be unique and not null.  The same ``key`` gives the same
    stand-ins, save where a collision is settled among other entities.  Null
    and empty texts, and texts without entities, stay as they are.  All other
    columns pass through; one already named n_replaced is replaced.
    """
    docs = docs.drop("n_replaced")
    hinted = docs.where(F.col("text").rlike(HINT)).select("doc_id", "text", _people().alias("people"))
    found = hinted.select("doc_id", "people", F.posexplode(F.regexp_extract_all("text", _searched(F.col("people")), F.lit(0))).alias("at", "entity"))
    parts = found.select("doc_id", "at", "entity", F.posexplode(_parts()).alias("part", "p")).select("doc_id", "at", "entity", "part", "p.*")
    parts = written(parts, "entity-parts")
    replaced = (
        parts.join(assign(parts.select("kind", "canonical"), key), ["kind", "canonical"])
        .groupBy("doc_id", "at", "entity")
        .agg(F.array_sort(F.collect_list(F.struct("part", _as_written().alias("new"), "kind"))).alias("parts"))
        .withColumn("new", F.array_join(F.col("parts.new"), " "))
        .withColumn("new", F.when(F.col("parts")[0]["kind"].startswith("name"), F.concat(F.regexp_extract("entity", "^" + _TITLE, 0), "new")).otherwise(F.col("new")))
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("__new"))
    )
    between = F.split("text", _searched(_people()), -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(between, F.concat(F.col("__new.new"), F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    text = F.when(F.col("__new").isNull(), F.col("text")).otherwise(rebuilt)
    return docs.join(replaced, F.col("doc_id") == F.col("__id"), "left").select(
        *(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns), F.coalesce(F.size("__new"), F.lit(0)).alias("n_replaced")
    )


def private_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with stand-ins for personal data and secrets.

    The key is read from the setting ``spark.motionframe.surrogateKey``, which
    a deployment keeps secret.
    """
    key = spark.conf.get("spark.motionframe.surrogateKey", "unkeyed")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).select("doc_id", "n_replaced", "text")
