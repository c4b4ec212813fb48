from pathlib import Path
from textwrap import indent

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_distinct,
    element_at,
    lit,
    size,
)

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan
from wardhouse.llm import queries
from wardhouse.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENSE_DIGESTS,
    LICENSE_TEXT_DIR,
    build_license_catalog,
)
from wardhouse.llm.licenses import canonical_digest, scan_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
MIT, BSD, SHORT_BSD, MPL, APACHE = (
    (LICENSE_TEXT_DIR / f"{name}.txt").read_text(encoding="utf-8")
    for name in ("MIT", "BSD-3-Clause", "BSD-2-Clause", "MPL-2.0", "Apache-2.0")
)
NO_LICENSE_RESULT = ((), None, False)
# The copyright holders and surrounding text are synthetic test data.
CASES = {
    "Copyright (c) 2031 Ana Lima\n\n" + MIT: (("MIT",), "permissive", True),
    "MIT License\n\nCopyright (c) 2031 Ana Lima\n\n"
    + MIT: (("MIT",), "permissive", True),
    "© Ana\r\n"
    + MIT.upper()
    .replace("SUBLICENSE", "sub-licence")
    .replace('"', "”"): (
        ("MIT",),
        "permissive",
        True,
    ),
    "# Copyright 2031 Ana\n# All rights reserved.\n# "
    + BSD.replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER").replace("\n", "\n# "): (
        ("BSD-3-Clause",),
        "permissive",
        True,
    ),
    MIT.replace("free of charge", "for a fee"): NO_LICENSE_RESULT,
    f"{generate_text(1, 9)}\n\n{MPL.replace('https', 'http')}\n{generate_text(2, 50_000)}": (
        ("MPL-2.0",),
        "copyleft",
        False,
    ),
    "A song.\nRELEASED UNDER THE MIT LICENCE!\nLicensed under CC BY-NC 4.0.": (
        ("CC-BY-NC-4.0", "MIT"),
        "restricted",
        False,
    ),
    "// SPDX-License-Identifier: Apache-2.0\nAll rights reserved.": (
        ("Apache-2.0",),
        "permissive",
        False,
    ),
    "A poem.\nAll rights reserved.": ((ALL_RIGHTS_RESERVED,), "proprietary", False),
    "This work is not licensed under the MIT License.": NO_LICENSE_RESULT,
    "Copyright 2031 Ana": NO_LICENSE_RESULT,
    "*** --- ***": NO_LICENSE_RESULT,
    "\r" * 500_000: NO_LICENSE_RESULT,
    **dict.fromkeys(EDGE_CASE_TEXTS, NO_LICENSE_RESULT),
}
RESULT_COLUMNS = ("licenses", "license_category", "is_license_text")


def test_matches_license_variants_but_not_modified_terms(either_spark):
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in CASES]
    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(either_spark, rows))
    )
    assert to_multiset(result_df, "text", *RESULT_COLUMNS) == {
        (text, *expected): 3 for text, expected in CASES.items()
    }
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_embedded_license_requires_all_paragraphs_in_consecutive_order(either_spark):
    grant, condition, disclaimer = MIT.split("\n\n")
    header = indent(f"Copyright 2031 Ana\n\n{APACHE}", " * ", lambda line: True)
    cases = {
        (f"/*\n{header} */\npackage demo;", "class Demo {}"): ("Apache-2.0",),
        ("A tool.", MIT.replace("\n", "\r\n"), "Thanks."): ("MIT",),
        ("Bundled:", SHORT_BSD, "Also bundled:", BSD): ("BSD-2-Clause", "BSD-3-Clause"),
        ("Bundled:", BSD): ("BSD-3-Clause",),
        ("A tool.", grant, "* * *", condition, disclaimer): ("MIT",),
        ("A tool.", grant, condition): (),
        ("A tool.", grant, condition, "No commercial use.", disclaimer): (),
        ("A tool.", condition, grant, disclaimer): (),
        (grant, grant, grant): (),
    }
    expected_by_text = {
        "\n\n".join(paragraphs): licenses for paragraphs, licenses in cases.items()
    }
    result_df = scan_licenses(
        create_documents_df(either_spark, [(1, text) for text in expected_by_text] * 3)
    )
    assert to_multiset(result_df, "text", "licenses", "is_license_text") == {
        (text, licenses, False): 3 for text, licenses in expected_by_text.items()
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_long_licenses_match_full_text_ignoring_case_and_spelling_variants(spark):
    rows, expected = [], {}
    for doc_id, license_id in enumerate(LONG_LICENSE_DIGESTS, start=1):
        path = SYSTEM_LICENSES / (
            license_id.removesuffix(".0") if "GPL" in license_id else license_id
        )
        text = path.read_text(encoding="utf-8")
        rows += [(doc_id, text), (doc_id, text.upper().replace("LICENSE", "LICENCE"))]
        rows += [(-doc_id, text.replace(" not ", " ", 1))]
        expected |= {(doc_id, True): 2, (-doc_id, False): 1}
    license_id = element_at(
        lit(list(LONG_LICENSE_DIGESTS)), F.abs("doc_id").cast("int")
    )
    is_match = col("is_license_text") & array_contains("licenses", license_id)
    assert (
        to_multiset(
            scan_licenses(create_documents_df(spark, rows)).select("doc_id", is_match)
        )
        == expected
    )


def test_each_catalog_digest_maps_to_one_license(spark):
    by_digest = build_license_catalog(spark).groupBy(canonical_digest(col("text")))
    assert (
        by_digest.agg(count_distinct("license_id").alias("ids"))
        .filter("ids > 1")
        .isEmpty()
    )


def test_supports_custom_catalog(spark):
    entries = [
        ("House", "internal", "Staff only."),
        ("Void", "permissive", "…"),
        (None,) * 3,
    ]
    catalog_df = create_df(
        spark, "license_id string, category string, text string", entries * 2
    )
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "STAFF  ONLY"), (2, "!")]), catalog_df
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == {
        (("House",), "internal", True): 1,
        NO_LICENSE_RESULT: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_detects_all_license_notices_on_full_table(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    notice_pattern = r"(?m)^((.*[Ll]icensed|Released) under .*|All rights reserved\.)$"
    actual = to_multiset(
        queries.document_licenses(spark, sf_dir).filter(size("licenses") > 0), "doc_id"
    )
    assert actual and actual == to_multiset(
        docs_df.filter(col("text").rlike(notice_pattern)), "doc_id"
    )
