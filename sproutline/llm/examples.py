"""Synthetic labelled sentences for training the scanners until reviewed findings are available.

A grammar maps rule names to lists of alternatives. Within an alternative, ``{name}`` expands to a random
choice from that rule and ``{name*8}`` to eight of them; ``«`` and ``»`` delimit the span a scanner should
detect. All credentials, numbers and personal names are randomly generated.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    from_json,
    instr,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from sproutline.functions.values import evaluate_once

Grammar = Mapping[str, Sequence[str]]

_MAX_EXPANSION_DEPTH = 7

_BASE_GRAMMAR = {
    "d": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base36": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "vowel": "aeiou",
    "syllable": ["{lower}{vowel}", "{vowel}{lower}", "{lower}{vowel}{lower}"],
    "word": ["the", "of", "and", "is", "{syllable}", "{syllable*2}", "{syllable*3}"],
    "Word": ["{upper}{syllable}", "{upper}{syllable*2}", "{upper}{syllable*3}"],
    "opening": [
        "",
        "{Word} ",
        "{Word} {word}, {word} ",
        "{word} {word}.\n",
        "{word} {word} {word} {word} {word} ",
    ],
    "closing": [
        "",
        ".",
        "\n{Word}",
        " {word} {word}.",
        ", {word} {word} {word}",
        ". {Word} {word}",
    ],
    "sentence": ["{opening}{sensitive}{closing}", "{opening}{harmless}{closing}"],
}

SECRETS_GRAMMAR: Grammar = {
    "sensitive": [
        '{secret_name}{is}"«{secret}»"',
        "{secret_name}{is}'«{secret}»'",
        "{secret_name}{is}«{secret}»",
        "Authorization: Bearer «{random}»",
        "postgres://{word}:«{secret}»@{word}.example.org/{word}",
        "«{issued}»",
        "{word}{is}«{issued}»",
    ],
    "harmless": [
        '{secret_name}{is}"{placeholder}"',
        "{secret_name}{is}{placeholder}",
        '{public_name}{is}"{public}"',
        "{public_name}{is}{public}",
        "{public_name} {public}",
        "{word}{is}{plain}",
        '{word}{is}"{plain}"',
        "{digest}",
        "{plain}",
        "postgres://{word}:{placeholder}@localhost/{word}",
    ],
    "is": [" = ", "=", ": "],
    "secret_name": [
        "token",
        "TOKEN",
        "api_key",
        "apiKey",
        "SECRET_KEY",
        "password",
        "client_secret",
        "passwd",
        "auth",
    ],
    "public_name": "commit sha256 checksum md5 id request_id integrity etag uuid public_key".split(),
    "secret": [
        "{random}",
        "{random}",
        "{issued}",
        "{base62*10}",
        "{base62*6}!{base62*5}",
        "{Word}{d*3}#{base62*3}",
    ],
    "random": [
        "{hex*32}",
        "{hex*40}",
        "{HEX*40}",
        "{hex*64}",
        "{base62*20}",
        "{base62*32}",
        "{base62}{base64*39}",
    ],
    "issued": [
        "AKIA{base36*16}",
        "ghp_{base62*36}",
        "xoxb-{d*11}-{d*12}-{base62*24}",
        "sk_live_{base62*24}",
        "sk-{base62*48}",
        "AIza{base62*35}",
        "eyJ{base62*32}9.eyJ{base62*48}.{base62*43}",
        "-----BEGIN RSA PRIVATE KEY-----\n{base64*64}\n{base64*64}\n-----END RSA PRIVATE KEY-----",
    ],
    "placeholder": [
        "your_api_key_here",
        "YOUR-TOKEN-HERE",
        "changeme",
        "password",
        "example_secret_{d*3}",
        "test-token-{d*4}",
        "xxxxxxxxxxxxxxxxxxxx",
        "00000000000000000000000000000000",
        "********",
        "$DATABASE_PASSWORD",
        "<insert-key>",
        "config.get_secret_value",
        "AKIA{d}XXXXXXXXEXAMPLE",
        "required",
    ],
    "public": ["{digest}", "{digest}", "{base62*22}", "sha512-{base64*86}=="],
    "digest": [
        "{hex*32}",
        "{hex*40}",
        "{HEX*40}",
        "{hex*64}",
        "{hex*8}-{hex*4}-4{hex*3}-{hex*4}-{hex*12}",
    ],
    "plain": [
        "{syllable*4}",
        "{Word}{Word}",
        "{d*8}",
        "{d}.{d*2}.{d}-beta",
        "parseBase64ResponseValue",
        "report_20{d*2}_final_version",
        "src/main/{word}/v{d}/{word}_test",
        "https://example.org/{word}/{d*6}/{word}-{word}-{word}",
    ],
}

PII_GRAMMAR: Grammar = {
    "sensitive": [
        "{phone_cue} «{phone}»",
        "«({d*3}) 555-{d*4}»",
        "{id_cue} «{national_id}»",
        "{card_cue} «{card}»",
        "{bank_cue} «{iban}»",
        "{birth_cue} «{date}»",
        "{mail_cue}«{syllable*3}{at}example{dot}org»",
        "«2001:db8:{hex*4}:{hex*3}::{hex*4}»",
        "«2001:db8:{hex*4}:{hex*4}:{hex*2}:{hex*4}:{hex*3}:{hex*4}»",
        "{home_cue}«{d*3} {Word} {street}»",
        "{title} «{person}»",
    ],
    "harmless": [
        "{thing} {phone}",
        "{thing} {national_id}",
        "{thing} {card}",
        "{thing} {iban}",
        "{event}{date}",
        "{d*9}",
        "{d*10}",
        "{d*16}",
        "{d*3} {d*3} {d*3} {unit}",
        "at {d*2}:{d*2}:{d*2}",
        "look at the dot {word}",
        "Dear {crowd}",
    ],
    "phone": [
        "{d*3}-555-{d*4}",
        "{d*3}.555.{d*4}",
        "0{d*2} {d*4} {d*4}",
        "{d*10}",
        "{d*3} {d*3} {d*3}",
    ],
    "national_id": ["9{d*2}-{d*2}-{d*4}", "9{d*2} {d*2} {d*4}", "9{d*8}"],
    "card": [
        "{d*4}.{d*4}.{d*4}.{d*4}",
        "{d*4} {d*4} {d*4} {d*4}",
        "{d*4}-{d*4}-{d*4}-{d*4}",
        "{d*16}",
    ],
    "iban": [
        "DE{d*20}",
        "ES{d*2} {d*4} {d*4} {d*4} {d*4} {d*4}",
        "GB{d*2}{upper*4}{d*14}",
    ],
    "date": ["1{d}/0{d}/19{d*2}", "2{d}.0{d}.20{d*2}", "19{d*2}-0{d}-1{d}"],
    "person": ["{Word}", "{Word} {Word}"],
    "at": [" [at] ", "(at)", "[at]", " at "],
    "dot": [" [dot] ", "(dot)", "[dot]", " dot "],
    "street": ["Street", "Avenue", "Road", "Lane", "Drive"],
    "phone_cue": ["call", "Phone:", "tel.", "mobile", "call me on", "fax"],
    "id_cue": ["SSN", "SSN:", "social security number", "passport", "taxpayer number"],
    "card_cue": ["card", "Visa", "credit card number", "Card:"],
    "bank_cue": ["IBAN", "IBAN:", "bank account", "transfer to"],
    "birth_cue": ["born", "born on", "DOB:", "date of birth", "birthday"],
    "mail_cue": ["", "write to ", "email ", "Contact: "],
    "home_cue": ["", "lives at ", "Address: "],
    "title": ["Mr.", "Mrs.", "Ms", "Dr.", "my name is", "Dear"],
    "thing": [
        "order",
        "invoice",
        "ISBN",
        "serial number",
        "part",
        "ticket",
        "version",
        "tracking",
        "Ref:",
    ],
    "event": ["", "published ", "updated on ", "due "],
    "unit": ["bytes", "euros", "dollars", "km"],
    "crowd": ["Customer", "Sir", "Team", "Reader", "All"],
}


def generate_synthetic_examples(
    spark: SparkSession, grammar: Grammar, num_examples: int, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``doc_id`` and ``text``, with ``spans`` marking any sensitive substring."""
    rules = {
        name: list(choices) for name, choices in {**_BASE_GRAMMAR, **grammar}.items()
    }
    choices_by_rule = from_json(lit(json.dumps(rules)), "map<string, array<string>>")

    def expand_template(template: Column, depth: Column) -> Column:
        def expand_token(token: Column, index: Column) -> Column:
            choices = choices_by_rule[substring_index(token, "*", 1)]
            repeat_count = coalesce(
                substring_index(token, "*", -1).try_cast("int"), lit(1)
            )

            def sample_choice(repeat_index: Column) -> Column:
                return choices[
                    pmod(
                        xxhash64(lit(seed), "id", depth, index, repeat_index),
                        size(choices),
                    ).cast("int")
                ]

            expansion = array_join(
                transform(sequence(lit(1), repeat_count), sample_choice), ""
            )
            return when(index % 2 == 0, token).otherwise(expansion)

        return array_join(transform(split(template, "[{}]"), expand_token), "")

    annotated_text = aggregate(
        sequence(lit(1), lit(_MAX_EXPANSION_DEPTH)), lit("{sentence}"), expand_template
    )
    sensitive_span = struct(
        (instr("marked", "«") - 1).alias("start"),
        (instr("marked", "»") - 2).alias("end"),
    )
    return (
        spark.range(num_examples)
        .withColumn("marked", evaluate_once(annotated_text))
        .select(
            col("id").alias("doc_id"),
            translate("marked", "«»", "").alias("text"),
            F.filter(array(sensitive_span), lambda span: span["start"] >= 0).alias(
                "spans"
            ),
        )
    )
