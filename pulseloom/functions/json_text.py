"""Strict parsing of text that should be exactly one JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the declared fields into a struct, or return null unless the text is exactly one matching JSON object.

    ``from_json`` stops after the first value and ignores trailing content, so the text is wrapped in an
    array between two sentinel objects. Each sentinel holds the text's own digest, so the input cannot
    close the array early, or open another, and forge the missing sentinel.
    """
    schema = f"objects array<struct<{fields_ddl}, `-seal` string>>, corrupt string"

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"-seal":"'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"objects":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_payload(parsed: Column) -> Column:
            first, payload, last = (
                F.get(parsed["objects"], index) for index in range(3)
            )
            is_intact = (
                (F.size(parsed["objects"]) == 3)
                & (first["-seal"] == digest)
                & (last["-seal"] == digest)
            )
            return F.when(
                is_intact & parsed["corrupt"].isNull(), payload.dropFields("`-seal`")
            )

        return F.get(
            F.transform(
                F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
                extract_payload,
            ),
            0,
        )

    return F.get(F.transform(F.array(F.sha1(text)), parse_with_sentinels), 0)
