"""Replaces personal data in texts by keyed surrogates of the same kind and form.

Email addresses, phone and card numbers, other formatted identifiers, IP addresses, secrets and names after
a form of address are detected. A card number must have a card's grouping and a valid check digit, so dates and ISBNs stay.
Names are replaced word by word: a surname has one surrogate with or without first names, whatever the title, and also
where the same text uses it later without a title. One entity gets one surrogate in the whole corpus, however it is written
(spaces, brackets and case of a number or address don't matter), and keeps its punctuation, letter case,
script and gender. No two entities share a surrogate and no surrogate is another entity of the corpus: those
that clash are drawn again, and only their new draws are joined to the texts that need them. Surrogates can't be traced back
without the key.

Everything is built from SQL functions. Defined results: null and empty texts, and texts without personal
data, stay as they are; rows with a null id are treated like others; equal texts get equal results; extra
columns stay.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.lookup import attach
from shopspark.llm.naming import restore, set_aside
from shopspark.sources.storage import new_run_dir, write_parquet

#: Forms of address that tell a gender, and those that don't.
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"]
MALE = ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин"]
OPEN = ["Dr", "Prof"]
#: Syllables of surrogate names, by script.
LATIN = ["ba", "do", "fe", "ga", "hi", "jo", "ka", "lu", "me", "no", "pi", "ra", "su", "ta", "vo", "wi"]
CYRILLIC = ["ба", "до", "ве", "га", "жи", "зо", "ка", "лу", "ме", "но", "пи", "ра", "су", "та", "фо", "ши"]
MOST_DRAWS = 30

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_TITLES = rf"(?:{'|'.join(FEMALE + MALE + OPEN)})"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++"
PATTERN = "|".join([
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    r"(?<![0-9A-Za-z])(?=[0-9a-fA-F]{32})(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9a-fA-F]++(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,}+)",
    r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    r"(?<!\d)\(\d{3}\) ?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?<![\d.-])(?<!\d )\d{3}[. -]\d{3}[. -]\d{4}(?![\d-]| \d)",
    r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    rf"(?<!\p{{L}}){_TITLES}\.? {_NAME}(?:[ -]{_NAME}){{0,3}}",
])


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_private(e: str) -> str:
    """SQL for whether what the pattern found is personal: long numbers must pass the check of card numbers and be no ISBN."""
    digits = f"regexp_replace({e}, '[ -]', '')"
    return f"({e} RLIKE '[^0-9 -]' OR length({digits}) < 13 OR (luhn_check({digits}) AND NOT {digits} RLIKE '^97[89][0-9]{{10}}$'))"


def kind(e: str) -> str:
    """SQL for the kind of the entity that the SQL expression ``e`` gives."""
    return (
        f"CASE WHEN {e} LIKE '%@%' THEN 'email' WHEN {e} RLIKE {_text(f'^{_TITLES}[. ]')} THEN 'name' "
        f"WHEN {e} RLIKE {_text(rf'^{_OCTET}(\.{_OCTET}){{3}}$')} THEN 'ip' WHEN {e} RLIKE '[A-Za-z]' THEN 'code' ELSE 'number' END"
    )


def identity(e: str) -> str:
    """SQL for what all spellings of an entity have in common, with its kind."""
    return (
        f"concat({kind(e)}, ':', CASE {kind(e)} WHEN 'number' THEN regexp_replace({e}, '[^0-9]', '') WHEN 'ip' THEN {e} "
        f"WHEN 'name' THEN regexp_replace({e}, '^\\\\p{{L}}+[.]? ', '') WHEN 'code' THEN replace({e}, ' ', '') ELSE lower({e}) END)"
    )


def surrogate(e: str, draw: str, key: str) -> str:
    """SQL for the surrogate of an entity; another ``draw`` gives another one."""
    seed = f"concat_ws('|', {_text(key)}, {draw}, {identity(e)}"
    bytes_ = f"concat(sha2({seed}, 'a'), 256), sha2({seed}, 'b'), 256))"

    def byte(i: str) -> str:
        return f"CAST(conv(substr(r, 2 * (({i}) % 64) + 1, 2), 16, 10) AS INT)"

    letter = "substr(s, i, 1)"
    drawn = byte("length(regexp_replace(substr(s, 1, i), '[^0-9A-Za-z]', ''))")
    letters = "IF(s RLIKE '^[0-9a-fA-F]+$', 6, 26)"
    end = "IF(s LIKE '%@%', length(s) - length(substring_index(s, '.', -1)), length(s))"
    spelled = (
        f"array_join(transform(sequence(1, length(s)), i -> CASE WHEN i > {end} THEN {letter} WHEN {letter} RLIKE '[0-9]' THEN chr(48 + {drawn} % 10) "
        f"WHEN {letter} RLIKE '[a-z]' THEN chr(97 + {drawn} % {letters}) WHEN {letter} RLIKE '[A-Z]' THEN chr(65 + {drawn} % {letters}) ELSE {letter} END), '')"
    )
    address = f"concat_ws('.', 1 + {byte('0')} % 223, {byte('1')}, {byte('2')}, {byte('3')})"
    # transform over one struct names the entity s and its random bytes r for the expressions above
    chosen = f"CASE {kind('s')} WHEN 'ip' THEN {address} ELSE {spelled} END"
    for short, long in (("s", "v.s"), ("r", "v.r")):
        chosen = _rename(chosen, short, long)
    return f"element_at(transform(array(named_struct('s', {e}, 'r', {bytes_})), v -> {chosen}), 1)"


def name_words(e: str) -> str:
    """SQL for the words of a name without its title."""
    return f"split(regexp_replace({e}, '^\\\\p{{L}}+[.]? ', ''), '[ -]')"


def name_word(word: str, title: str, draw: str, key: str) -> str:
    """SQL for the surrogate of one word of a name, with the ending of the title's gender."""
    hashed = f"sha2(concat_ws('|', {_text(key)}, {draw}, 'name', {word}), 512)"
    cyrillic = f"{word} RLIKE '[\\\\u0400-\\\\u04FF]'"
    syllables = f"IF({cyrillic}, array({', '.join(map(_text, CYRILLIC))}), array({', '.join(map(_text, LATIN))}))"
    female = f"{title} RLIKE {_text('^(' + '|'.join(FEMALE) + ')[. ]')}"
    ending = f"IF({cyrillic}, IF({female}, 'ва', 'в'), IF({female}, 'na', 'n'))"
    drawn = f"transform(sequence(1, 3 + {draw}), i -> element_at({syllables}, CAST(conv(substr({hashed}, i, 1), 16, 10) AS INT) + 1))"
    return f"concat(initcap(array_join({drawn}, '')), {ending})"


def entities_of(e: str) -> str:
    """SQL for the parts of a found place that have surrogates of their own: the words of a name, else the whole."""
    return f"IF({kind(e)} = 'name', transform({name_words(e)}, w -> concat('Dr ', w)), array({e}))"


def _rename(sql: str, old: str, new: str) -> str:
    """The SQL with one variable renamed outside quoted texts."""
    parts = re.split(r"('(?:[^'\\]|\\.)*')", sql)
    return "".join(p if k % 2 else re.sub(rf"(?<![\w.]){old}(?![\w(])", new, p) for k, p in enumerate(parts))


def later_draws(entities: DataFrame, key: str) -> DataFrame:
    """(identity, draw) of the entities whose first surrogates clash with another's, or with an entity of the corpus."""
    spark = entities.sparkSession
    state = entities.select(F.expr(identity("entity")).alias("identity"), "entity").groupBy("identity").agg(F.min("entity").alias("entity"))
    state = write_parquet(state.withColumn("draw", F.lit(0)), new_run_dir(spark, "surrogate_draws"))
    for _ in range(MOST_DRAWS):
        word = name_word("substring_index(entity, ' ', -1)", "entity", "draw", key)
        # transform over one surrogate names it d, so that its long expression stands in the plan once
        other = f"element_at(transform(array({surrogate('entity', 'draw', key)}), d -> {identity('d')}), 1)"
        drawn = state.withColumn("new", F.expr(f"IF(identity LIKE 'name:%', concat('name:', {word}), {other})"))
        # a real name with a woman's ending also bars the surrogate that differs only in that ending
        forms = "array_distinct(array(identity, IF(identity LIKE 'name:%', regexp_replace(identity, '(?<=n)a$|(?<=в)а$', ''), identity)))"
        real = state.select(F.explode(F.expr(forms)).alias("new")).distinct().withColumn("real", F.lit(True))
        owners = drawn.groupBy("new").agg(F.min("identity").alias("owner")).join(real, "new", "left")
        judged = drawn.join(owners, "new").withColumn("clash", (F.col("owner") != F.col("identity")) | F.col("real").isNotNull())
        judged = write_parquet(judged.select("identity", "entity", "draw", "clash"), new_run_dir(spark, "surrogate_draws"))
        state = judged.select("identity", "entity", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))
        if judged.where("clash").isEmpty():
            return state.where("draw > 0").select("identity", "draw")
    raise ValueError("there are more entities of one form than surrogates for them")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and n_entities, the number of places replaced (it replaces a column of that name)."""
    spark = docs.sparkSession
    found = f"regexp_extract_all(text, {_text(PATTERN)}, 0)"
    coded = set_aside(docs, "text").withColumn("_code", F.xxhash64("text"))
    private = f"filter({found}, e -> {is_private('e')})"
    places = coded.select("_code", F.explode(F.array_distinct(F.expr(f"flatten(transform({private}, e -> {entities_of('e')}))"))).alias("entity"))
    places = write_parquet(places, new_run_dir(spark, "personal_data"))
    again = later_draws(places.select("entity"), key)
    draws = places.select("_code", F.expr(identity("entity")).alias("identity")).distinct().join(again, "identity")
    draws = draws.groupBy("_code").agg(F.map_from_entries(F.collect_list(F.struct("identity", "draw"))).alias("_draws"))
    draws = write_parquet(draws, new_run_dir(spark, "personal_data_draws"))

    texts = attach(coded, draws, ["_code"]).withColumn("_found", F.expr(found))
    word = name_word("w", "e", "coalesce(_draws[concat('name:', w)], 0)", key)
    # the title and what stands between the words stay
    separators = "regexp_extract_all(substr(e, length(regexp_extract(e, '^\\\\p{L}+[.]? ', 0)) + 1), '[ -]', 0)"
    name = (
        f"concat(regexp_extract(e, '^\\\\p{{L}}+[.]? ', 0), array_join(flatten(zip_with("
        f"transform({name_words('e')}, w -> {word}), {separators}, (a, b) -> array(a, coalesce(b, '')))), ''))"
    )
    other = surrogate("e", f"coalesce(_draws[{identity('e')}], 0)", key)
    new = f"transform(_found, e -> CASE WHEN NOT {is_private('e')} THEN e WHEN {kind('e')} = 'name' THEN {name} ELSE {other} END)"
    whole = f"array_join(flatten(zip_with(split(text, {_text(PATTERN)}, -1), {new}, (a, b) -> array(a, coalesce(b, '')))), '')"
    texts = texts.withColumn("_names", F.expr(f"filter(_found, e -> {kind('e')} = 'name')")).withColumn("text", F.expr(f"IF(size(_found) > 0, {whole}, text)"))
    known = f"flatten(transform(_names, e -> transform({name_words('e')}, w -> named_struct('w', w, 'new', {word}))))"
    mention = "concat('(?<!\\\\p{L})\\\\Q', n.w, '\\\\E(?!\\\\p{L})')"
    mentions = f"aggregate({known}, text, (t, n) -> regexp_replace(t, {mention}, n.new))"
    texts = texts.withColumn("text", F.expr(f"IF(size(_names) > 0, {mentions}, text)"))
    n_entities = F.greatest(F.expr(f"size(filter(_found, e -> {is_private('e')}))"), F.lit(0)).cast("long")
    return restore(texts.withColumn("n_entities", n_entities), docs, ("text",), "n_entities")
