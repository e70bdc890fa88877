"""Test that license templates match exactly the text variants their markup allows."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.jobs import license_findings
from aerotally.llm.license_templates import TEMPLATES
from aerotally.llm.licenses import LicenseScanner, Template, scan_licenses
from tests.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

# The copyright holders and all edits to these license texts are synthetic test data.
BSD_TEMPLATE = """Copyright (c) 2020 Example Works
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ENDORSEMENT_CLAUSE = """3. Neither the name of Example Works Ltd nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
FULL_TEXTS = {
    "mit": MIT,
    "isc": ISC,
    "bsd-2-clause": BSD_TEMPLATE.format(""),
    "bsd-3-clause": BSD_TEMPLATE.format(ENDORSEMENT_CLAUSE),
}

# Maps each markup fragment to its equivalent regex, assuming single-letter words.
TEMPLATE_REGION_PATTERNS = {
    "a": "a",
    "b c": "bc",
    "<<beginOptional>>b<<endOptional>>": "b?",
    "<<beginOptional>>a <<beginOptional>>c<<endOptional>> b<<endOptional>>": "(ac?b)?",
    '<<var;name="x";original="a > b";match=".+">>': ".{1,3}",
    '<<var;name="x";match=".{0,4}">>': ".{0,2}",
    '<<var;name="x";match="a b|c">>': "(ab|c)",
}


def find_license_matches(text, templates=TEMPLATES):
    return LicenseScanner(templates).scan(pa.array([text])).to_pylist()[0]["matches"]


@pytest.mark.parametrize(("free_words", "free"), [(3, ".{1,3}"), (None, ".+")])
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sampled_from(["a", "b c", '<<var;name="x";match="a b|c">>']),
    st.lists(st.sampled_from(list(TEMPLATE_REGION_PATTERNS)), max_size=4),
    st.lists(st.text("abc", max_size=14), max_size=3),
)
def test_automata_match_equivalent_regexes(
    free_words, free, first_region, other_regions, texts
):
    regex = "".join(
        TEMPLATE_REGION_PATTERNS[region] for region in [first_region, *other_regions]
    )
    pattern = re.compile(regex.replace(".{1,3}", free))
    scanner = LicenseScanner(
        [Template("label", "name", " ".join([first_region, *other_regions]))],
        free_words,
    )
    results = scanner.scan(
        pa.array([", ".join(text) for text in texts], pa.string())
    ).to_pylist()
    for text, result in zip(texts, results, strict=True):
        spans = [
            (start, n)
            for start in range(len(text))
            for n in range(len(text) - start, 0, -1)
        ]
        shortest_matches = {
            start: n for start, n in spans if pattern.fullmatch(text, start, start + n)
        }
        assert [(m["first_word"], m["n_words"]) for m in result["matches"]] == list(
            shortest_matches.items()
        )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD_TEMPLATE.format(""), {"bsd-2-clause"}),
        (BSD_TEMPLATE.format(ENDORSEMENT_CLAUSE), {"bsd-3-clause"}),
        (BSD_TEMPLATE.format("").replace("are permitted", "are not permitted"), set()),
        (BSD_TEMPLATE.format("You must also send a postcard."), set()),
        (MIT.replace("CONNECTION", "CONNEC-\nTION"), {"mit"}),
        (
            "Distributed under the terms of the GNU General Public License (GPL) v2.",
            {"gpl-2"},
        ),
        (
            "Licensed under a Creative Commons Attribution-ShareAlike 4.0 license",
            {"cc-by-sa"},
        ),
        (
            "// SPDX-License-Identifier: MPL-2.0\n// All rights reserved.",
            {"mpl-2", "all-rights-reserved"},
        ),
        ("They studied at MIT and hold a license to fly an Apache.", set()),
    ],
)
def test_labels_known_license_variants(text, labels):
    (result,) = (
        LicenseScanner(TEMPLATES, free_words=30).scan(pa.array([text])).to_pylist()
    )
    assert {match["label"] for match in result["matches"]} == labels


@pytest.mark.parametrize("label", FULL_TEXTS)
def test_license_match_requires_complete_disclaimer(label):
    text = FULL_TEXTS[label]
    assert [match["label"] for match in find_license_matches(text)] == [label]
    assert not find_license_matches(text.replace("IN NO EVENT", "IN EVERY EVENT"))
    assert not find_license_matches(text.partition("IMPLIED")[0])
    assert not find_license_matches(text.rsplit(maxsplit=1)[0])


def test_matches_copyright_holder_list_of_any_length(spark):
    holders = " and ".join(f"Example Works {n}" for n in range(500))
    texts = [
        re.sub(r"THE (AUTHOR|COPYRIGHT HOLDER)S?", holders, t)
        for t in FULL_TEXTS.values()
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), TEMPLATES)
    labels_df = scanned_df.selectExpr("doc_id", "explode(licenses.matches.label)")
    assert collect_sorted_rows(labels_df) == list(enumerate(FULL_TEXTS))


def test_overlapping_matches_share_long_wildcard_region():
    template = Template("label", "name", 'a <<var;name="x";match=".*">> b')
    matches = find_license_matches("a " * 20_000 + "b", [template])
    assert [match["n_words"] for match in matches] == list(range(20_001, 1, -1))


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "a <<other>>",
        'a <<var;match="b+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        LicenseScanner([Template("label", "name", markup)], free_words=3)


def test_handles_edge_case_rows_and_empty_input(spark):
    notice = "word " * 200_000 + "CC BY-NC"
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, notice)]).selectExpr(
        "*", "1 AS licenses"
    )
    scanned_df = scan_licenses(docs, TEMPLATES)
    assert (scanned_df.columns, scanned_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) + 1,
    )
    matches_df = scanned_df.selectExpr("inline(licenses.matches)")
    assert collect_sorted_rows(matches_df) == [("cc-by-nc", "phrase", 200_000, 3, 3)]
    assert collect_sorted_rows(scan_licenses(documents(spark, []), TEMPLATES)) == []


def test_sample_corpus_matches_reference_sql(spark, medium):
    findings_df = license_findings(spark, medium)
    assert_matches_reference_sql(
        findings_df.drop("labels", "score"), "license_phrases", medium
    )
    assert ("gpl-3",) in collect_sorted_rows(findings_df.select("labels"))
    assert findings_df.where("(score > 0) != (labels != '') OR score > 1").isEmpty()
