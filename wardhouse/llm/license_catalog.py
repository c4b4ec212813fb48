"""License catalog: full text for short licenses, headers and notices; digests for long licenses."""

from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LICENSE_TEXT_DIR = Path(__file__).parent / "license_texts"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each SPDX id to its category, followed by the aliases used in notices.
UNVERSIONED_LICENSES = {
    "MIT": ("permissive", "MIT", "Expat"),
    "ISC": ("permissive", "ISC"),
    "Zlib": ("permissive", "zlib"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD",
        "Modified BSD",
    ),
    "Unlicense": ("public_domain", "Unlicense"),
}
# License families as (SPDX id prefix, category, versions, aliases).
VERSIONED_LICENSES = (
    ("Apache", "permissive", ("1.1", "2.0"), ("Apache", "Apache Software")),
    ("BSL", "permissive", ("1.0",), ("Boost Software",)),
    ("CC0", "public_domain", ("1.0",), ("CC0", "Creative Commons Zero")),
    ("MPL", "copyleft", ("1.1", "2.0"), ("MPL", "Mozilla Public")),
    ("EPL", "copyleft", ("1.0", "2.0"), ("EPL", "Eclipse Public")),
    ("ODbL", "copyleft", ("1.0",), ("ODbL", "Open Database")),
    ("GPL", "copyleft", ("2.0", "3.0"), ("GPL", "GNU GPL", "GNU General Public")),
    (
        "LGPL",
        "copyleft",
        ("2.1", "3.0"),
        ("LGPL", "GNU LGPL", "GNU Lesser General Public"),
    ),
    ("AGPL", "copyleft", ("3.0",), ("AGPL", "GNU AGPL", "GNU Affero General Public")),
    ("GFDL", "copyleft", ("1.2", "1.3"), ("GFDL", "GNU Free Documentation")),
)
# CC BY variants as (SPDX id suffix, category, conditions in addition to attribution).
CREATIVE_COMMONS = (
    ("", "permissive", ""),
    ("-SA", "copyleft", "ShareAlike"),
    ("-ND", "restricted", "NoDerivatives"),
    ("-NC", "restricted", "NonCommercial"),
    ("-NC-SA", "restricted", "NonCommercial ShareAlike"),
    ("-NC-ND", "restricted", "NonCommercial NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# `licenses.canonical_digest` of the official text of each long license.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-2.0": "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273",
    "GPL-3.0": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}

HEADING_TEMPLATES = (
    "",
    "{id} License\n",
    "The {id} License\n",
    "The {id} License ({id})\n",
)
TITLE_TEMPLATES = (
    "{name} {version}",
    "{name} v{version}",
    "{name} version {version}",
    "{name} {version} License",
    "{name} {version} International License",
    "{name} License {version}",
    "{name} License v{version}",
    "{name} License, Version {version}",
)
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog, with one `license_id`, `category`, `text` row per text variant."""
    titles = list(_generate_titles())
    categories = {license_id: category for license_id, category, _ in titles}
    full_texts = [
        (
            path.stem,
            categories[path.stem],
            heading.format(id=path.stem) + path.read_text("utf-8"),
        )
        for path, heading in product(
            sorted(LICENSE_TEXT_DIR.glob("*.txt")), HEADING_TEMPLATES
        )
    ]
    tags = [
        (spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, category in categories.items()
    ]
    prefixes = [
        "License:",
        *map(" ".join, product(NOTICE_SUBJECTS, GRANT_PHRASES, ("", "the"))),
    ]
    notices = [
        (*entry, f"{prefix} {title}.")
        for *entry, title in titles
        for prefix in prefixes
    ]
    rights_reserved = (ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved.")
    columns = map(
        pa.array, zip(*full_texts, *tags, *notices, rights_reserved, strict=True)
    )
    return spark.createDataFrame(
        pa.table(list(columns), ["license_id", "category", "text"])
    )


def build_long_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalog of digest-only licenses, with `license_id`, `category` and `digest`."""
    categories = {
        license_id: category for license_id, category, _ in _generate_titles()
    }
    entries = [
        {
            "license_id": spdx_id,
            "category": categories[spdx_id],
            "digest": bytes.fromhex(digest),
        }
        for spdx_id, digest in LONG_LICENSE_DIGESTS.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries))


def _generate_titles():
    """Yield (license id, category, title) for every combination of alias, version and template."""
    for license_id, (category, *names) in UNVERSIONED_LICENSES.items():
        for name, suffix in product(names, ("", " License")):
            yield license_id, category, name + suffix
    creative_commons = (
        (
            f"CC-BY{id_suffix}",
            category,
            CREATIVE_COMMONS_VERSIONS,
            (f"CC BY{id_suffix}", f"Creative Commons Attribution {conditions}"),
        )
        for id_suffix, category, conditions in CREATIVE_COMMONS
    )
    for id_prefix, category, versions, names in (
        *VERSIONED_LICENSES,
        *creative_commons,
    ):
        for version, name, template in product(versions, names, TITLE_TEMPLATES):
            short_version = (
                version if id_prefix.startswith("CC") else version.removesuffix(".0")
            )
            for version_label in dict.fromkeys((version, short_version)):
                yield f"{id_prefix}-{version}", category, template.format(
                    name=name, version=version_label
                )
