"""Replace personal data and secrets by keyed surrogates, with built-in column functions only.

The same entity gets the same surrogate everywhere, different entities get different ones, and no
surrogate equals an entity of the corpus. A surrogate keeps the kind and the format of what it
replaces: separators, letter case and script, country code, card network and check digit, the top
domain of an address, and the gender of a titled name.

Surnames and given names are entities of their own, so a person keeps one new surname with and without
a given name. A draw depends on a secret key, the entity and the number of the attempt. All distinct entities draw
at once; those whose draw is taken draw again. Texts without entities are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.sources.tables import save_table

MALE = ("Mr", "Herr", "Monsieur", "Señor", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "г-жа")
# Given names by gender and script.
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Emma", "Helena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Игорь", "Максим", "Олег", "Павел", "Роман", "Юрий"),
    ("f", "cyrillic"): ("Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"),
}
# Surnames are put together from these.
SYLLABLES = {
    "latin": ("bar", "del", "fen", "gor", "hal", "kem", "lin", "mar", "nol", "per", "ros", "sel", "tam", "ver", "wil", "zan"),
    "cyrillic": ("бар", "вел", "гор", "дан", "зам", "кор", "лев", "мар", "нов", "пет", "рос", "сел", "тар", "фед", "хар", "шам"),
}

# How the names of values that are kept secret end, in any case: access_token is one, too.
SECRETS = ("password", "passwd", "secret", "token", "api[_-]?key", "access[_-]?key", "secret[_-]?key", "private[_-]?key")

# French, Spanish and German phone numbers, with and without the country code.
NATIONAL_PHONE = "|".join((
    r"(?:\+33[ .-]?(?:\(0\) ?)?|(?<![\d+.-])0)[1-9](?:[ .-]\d{2}){4}(?![ .-]?\d)", r"\+33[1-9]\d{8}(?!\d)",
    r"\+34[ .-]?\d{3}(?:(?:[ .-]?\d{3}){2}|(?:[ .-]?\d{2}){3})(?!\d)",
    r"(?<![\d+.-])(?<!\d )[6-9]\d{2}(?: \d{2}){3}(?! ?\d)", r"(?<![\d+.-])(?<!\d )[67]\d{2} \d{3} \d{3}(?! ?\d)",
    r"\+49[ .-]?(?:\(0\) ?)?[1-9]\d{1,4}[ /.-]?(?:\d{5,9}|\d{3,4}[ -]\d{3,5}|\d{2}(?:[ -]\d{2}){2,3})(?!\d)",
    r"(?<![\d+.-])0[1-9]\d{1,3}[ /-]\d{5,8}(?!\d)"))

# What counts as an entity, by kind; the first kind that fits a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"\bAKIA[A-Z0-9]{16}\b|(?<=[=:] ?[\"']?)"
              rf"(?<=(?i:{'|'.join(SECRETS)})[\"']? ?[=:] ?[\"']?)(?=[^\s\"]*[\p{{L}}\p{{N}}])[^\s\"'][^\s\"]{{4,}}[^\s\"']",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){3}(?![\d-])",
    "phone": NATIONAL_PHONE + r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{10,14}(?!\d)",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "person": rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of these has no entity; looking for them is much cheaper than for entities.
SIGNS, WORDS = "[0-9@=:]", (*MALE, *FEMALE, "AKIA")
# Hexadecimal secrets in capitals are other spellings of those in small letters.
CAPITAL_HEX = "^[0-9A-F]{16,}$"
# Draws before giving up: only a corpus with more entities than a format can tell apart gets there.
ATTEMPTS = 50


def _has_entities(text: Column) -> Column:
    signs = text.rlike(SIGNS)
    for word in WORDS:
        signs |= text.contains(word)
    return F.coalesce(F.when(signs, text.rlike(ENTITY)), F.lit(False))


def _is_national(entity: Column) -> Column:
    return entity.rlike(f"^(?:{NATIONAL_PHONE})$")


def _kind(entity: Column) -> Column:
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (F.when(entity.rlike(f"^(?:{PATTERNS['email']})$"), "email")
            .when(entity.rlike(f"^(?:{PATTERNS['person']})$"), "person")
            .when(entity.rlike(r"^\d+(\.\d+){3}$"), "address")
            .when(entity.rlike(r"^[\d -]+$") & (digits == 16), "card")
            .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "number")
            .when(entity.rlike(r"^[+(\d][\d ().-]+$") & (digits >= 10) | _is_national(entity), "phone")
            .otherwise("secret"))


def _identity(kind: Column, entity: Column) -> Column:
    """What different spellings of one entity share."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(kind == "email", F.lower(entity))
            .when((kind == "phone") & _is_national(entity), F.right(F.regexp_replace(
                F.regexp_replace(entity, r"[^+\d]", ""), r"^(?:\+\d\d0?|0)", ""), F.lit(10)))
            .when(kind == "phone", F.right(digits, F.lit(10)))
            .when(kind.isin("card", "number"), digits)
            .when(entity.rlike(CAPITAL_HEX), F.lower(entity))
            .otherwise(entity))


def _byte(seed: Column, place: Column) -> Column:
    """A number from 0 to 255 for a place, from a seed of 128 hexadecimal digits."""
    return F.conv(F.substring(seed, F.pmod(place, F.lit(63)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(choices: str, number: Column) -> Column:
    return F.substring(F.lit(choices), F.pmod(number, F.lit(len(choices))) + 1, F.lit(1))


def _redraw(text: Column, seed: Column) -> Column:
    """Every digit becomes a digit and every letter one of its script and case; the rest stays."""
    hexadecimal = text.rlike("^[0-9a-f]{16,}$")

    def letter(c: Column, place: Column) -> Column:
        n = _byte(seed, place)
        return (F.when(c.rlike("[0-9]"), _pick("0123456789", n))
                .when(hexadecimal, _pick("abcdef", n))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(F.lower(c) == c, _pick("абвгдежзиклмнопрстуфхцчшэюя", n))
                      .otherwise(_pick("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", n)))
                .when(c.rlike(r"\p{Lu}"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", n))
                .when(c.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", n))
                .otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), letter), "")


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit that completes a number."""
    def weigh(c: Column, place: Column) -> Column:
        doubled = c.cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _choose(choices: tuple[str, ...], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), F.pmod(number, F.lit(len(choices))))


def _surname(old: Column, seed: Column, attempt: Column) -> Column:
    """Syllables of the old name's script, one more with every attempt."""
    cyrillic = old.rlike(r"\p{IsCyrillic}")
    return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3) + attempt), lambda i: F.when(
        cyrillic, _choose(SYLLABLES["cyrillic"], _byte(seed, i))).otherwise(
        _choose(SYLLABLES["latin"], _byte(seed, i)))), ""))


def _given(kind: Column, old: Column, seed: Column, attempt: Column) -> Column:
    """A given name of the gender and script; later attempts join two or more, as in Anna-Maria."""
    cyrillic = old.rlike(r"\p{IsCyrillic}")
    return F.array_join(F.transform(F.sequence(F.lit(0), F.ceil(attempt / 3).cast("int")), lambda i: F.coalesce(*(
        F.when((kind == f"given {gender}") & (cyrillic == (script == "cyrillic")), _choose(names, _byte(seed, i)))
        for (gender, script), names in GIVEN.items()))), "-")


def _names(person: Column) -> Column:
    """The parts of a titled name that are entities of their own: the surname, and a given name if any."""
    parts = F.split(person, " ")
    gender = F.when(F.rtrim(F.replace(F.element_at(parts, 1), F.lit("."), F.lit(""))).isin(*MALE), "given m")
    given = F.struct(F.coalesce(gender, F.lit("given f")).alias("kind"), F.element_at(parts, 2).alias("identity"))
    surname = F.struct(F.lit("surname").alias("kind"), F.element_at(parts, -1).alias("identity"))
    return F.when(F.size(parts) > 2, F.array(given, surname)).otherwise(F.array(surname))


def _draw(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, attempt.cast("string")), 512)
    host_end = F.regexp_extract(identity, r"\.[^.]*$", 0)
    body = F.left(identity, F.length(identity) - F.length(host_end))
    # A short address has few others of its length: later draws are longer.
    longer = F.when(attempt > 3, F.concat(attempt.cast("string"), _redraw(body, seed))).otherwise(_redraw(body, seed))
    card = F.concat(F.left(identity, F.lit(1)), F.substring(
        _redraw(identity, seed), F.lit(2), F.length(identity) - 2))
    return (F.when(kind == "email", F.concat(longer, host_end))
            .when(kind == "address", F.array_join(F.transform(
                F.sequence(F.lit(0), F.lit(3)), lambda i: (_byte(seed, i) % 254 + 1).cast("string")), "."))
            .when(kind == "card", F.concat(card, _check_digit(card)))
            .when(kind == "phone", F.concat(_pick("23456789", _byte(seed, F.lit(20))),
                                            F.substring(_redraw(identity, seed), 2, 9)))
            .when(kind == "number", _redraw(identity, seed))
            .when(kind == "surname", _surname(identity, seed, attempt))
            .when(kind.startswith("given"), _given(kind, identity, seed, attempt))
            .when(identity.startswith("AKIA"), F.concat(F.lit("AKIA"), F.substring(_redraw(identity, seed), 5, 100)))
            # Later draws of a crowded format, such as six-digit codes, are longer.
            .when(attempt > 3, F.concat(attempt.cast("string"), _redraw(identity, seed)))
            .otherwise(_redraw(identity, seed)))


def _render(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of the entity."""
    digits = F.regexp_replace(entity, r"\D", "")
    filled = F.concat(F.left(digits, F.length(digits) - F.length(surrogate)), surrogate)

    def fill(c: Column, place: Column) -> Column:
        before = F.regexp_replace(F.left(entity, place + 1), r"\D", "")
        return F.when(c.rlike("[0-9]"), F.substring(filled, F.length(before), F.lit(1))).otherwise(c)

    return (F.when(kind.isin("phone", "card", "number"), F.array_join(F.transform(F.split(entity, ""), fill), ""))
            .when((kind == "email") & (entity == F.upper(entity)) | entity.rlike(CAPITAL_HEX), F.upper(surrogate))
            .otherwise(surrogate))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for distinct ``entities`` (kind, identity), all different."""
    drawn = entities.withColumn("attempt", F.lit(0))
    for _ in range(ATTEMPTS):
        drawn = drawn.withColumn("surrogate", _draw(F.col("kind"), F.col("identity"), F.col("attempt"), key))
        drawn = save_table(drawn, "surrogates")
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity")).alias("first"))
        # A given name may well be somebody else's: the surname beside it is new.
        taken = entities.where(~F.col("kind").startswith("given")).select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("taken"))
        drawn = (drawn.join(first, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
                 .withColumn("again", F.col("taken").isNotNull() | (F.col("first.identity") != F.col("identity"))))
        if not drawn.where("again").limit(1).count():
            return drawn.select("kind", "identity", "surrogate")
        drawn = drawn.select("kind", "identity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise ValueError("more entities of one format than it has different surrogates")


def _untitled(entities: Column, new: Column) -> Column:
    """(old, new) for the names behind the titles in ``entities``: the whole names, then the surnames."""
    titled = F.filter(F.arrays_zip(entities.alias("old"), new.alias("new")),
                      lambda x: x["old"].rlike(f"^(?:{PATTERNS['person']})$"))

    def cut(pattern: str) -> Column:
        return F.transform(titled, lambda x: F.struct(
            F.regexp_replace(x["old"], pattern, "").alias("old"), F.regexp_replace(x["new"], pattern, "").alias("new")))

    # Shorter words after a title are mostly articles.
    return F.filter(F.array_distinct(F.concat(cut("^[^ ]+ "), cut("^.* "))), lambda x: F.length(x["old"]) > 2)


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) with their entities replaced.

    A person named with a title is also replaced where the same text has the whole name or the surname
    without it. Returns one row per input row: ``doc_id``, ``text`` and ``n_entities``. ``key`` is secret; with it
    the surrogates are the same in every run over the same entities. Null and empty texts, and texts
    without entities, stay as they are. Repeated rows are each replaced, in the same way.
    """
    docs = docs.select("doc_id", "text")
    plain = docs.where(~_has_entities(F.col("text"))).withColumn("n_entities", F.lit(0))
    # Written first, so that the row number stays the same whenever a task runs again.
    marked = save_table(
        docs.where(_has_entities(F.col("text"))).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.split("text", ENTITY, -1).alias("between"),
            F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("entities")), "marked_texts")
    kind = _kind(F.col("entity"))
    spots = (marked.select("row", F.posexplode("entities").alias("place", "entity"))
             .withColumn("kind", kind)
             .withColumn("parts", F.when(F.col("kind") == "person", _names(F.col("entity"))).otherwise(F.array(F.struct(
                 "kind", _identity(F.col("kind"), F.col("entity")).alias("identity")))))
             .select("row", "place", "entity", F.when(F.col("kind") == "person", F.substring_index("entity", " ", 1))
                     .alias("title"), F.posexplode("parts").alias("part", "x")).select("*", "x.*").drop("x"))
    surrogates = draw_surrogates(save_table(spots.select("kind", "identity").distinct(), "entities"), key)
    new = (spots.join(surrogates, ["kind", "identity"])
           .select("row", "place", "title", F.struct("part", _render(F.col("kind"), F.col("entity"), F.col("surrogate"))
                                                     .alias("new")).alias("name"))
           .repartition("row").groupBy("row", "place", "title").agg(F.sort_array(F.collect_list("name")).alias("names"))
           .select("row", F.struct("place", F.concat_ws(" ", "title", F.transform("names", lambda x: x["new"]))
                                   .alias("new")).alias("spot"))
           .groupBy("row").agg(F.transform(F.sort_array(F.collect_list("spot")), lambda x: x["new"]).alias("new")))
    replaced = marked.join(new, "row").withColumn("names", _untitled(F.col("entities"), F.col("new")))
    names = F.array_join(F.transform("names", lambda x: x["old"]), "|")
    replaced = replaced.withColumn("mention", F.when(F.size("names") > 0, F.concat(
        F.lit(r"(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))))

    def rename(part: Column) -> Column:
        """The part of a text with the mentions in it replaced, and their number."""
        found = F.transform(F.regexp_extract_all(part, F.col("mention"), F.lit(0)), lambda name: F.get(
            F.filter("names", lambda x: x["old"] == name), F.lit(0))["new"])
        pieces = F.arrays_zip(F.split(part, F.col("mention"), -1).alias("text"), found.alias("name"))
        return F.struct(F.array_join(F.transform(pieces, lambda x: F.concat(
            x["text"], F.coalesce(x["name"], F.lit("")))), "").alias("text"), (F.size(pieces) - 1).alias("n"))

    replaced = replaced.withColumn("parts", F.transform("between", lambda part: F.when(
        F.col("mention").isNotNull(), rename(part)).otherwise(F.struct(part.alias("text"), F.lit(0).alias("n")))))
    text = F.array_join(F.transform("parts", lambda part, i: F.concat(
        part["text"], F.coalesce(F.get(F.col("new"), i), F.lit("")))), "")
    mentions = F.aggregate("parts", F.lit(0), lambda n, part: n + part["n"])
    return plain.unionByName(replaced.select(
        "doc_id", text.alias("text"), (F.size("entities") + mentions).alias("n_entities")))
