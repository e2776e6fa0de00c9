"""Tests for reading XML pages: fields, well-formedness and folders. All records, valid or corrupt, are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from litsieve.operators import batches, records
from litsieve.sources.pages import split_page_rows, read_pages, write_pages
from tests import brute_force as brute
from tests.support import (
    article,
    assert_same_rows,
    book_xml,
    make_dataframe,
    page_xml,
    collect_rows,
    read_table_rows,
    values,
    write_files,
)

FILE_SCHEMA = "file_id bigint, file_name string, file_text string"

FULL_RECORD = """
<PubmedArticle>
  <MedlineCitation>
    <PMID Version="1">101</PMID>
    <Article>
      <Journal><JournalIssue><PubDate><Year>2020</Year></PubDate></JournalIssue></Journal>
      <ArticleTitle>Role of <i>TP53</i> in repair &amp; growth</ArticleTitle>
      <ELocationID EIdType="pii">S1</ELocationID>
      <ELocationID EIdType="doi">10.0000/demo.101</ELocationID>
      <Abstract>
        <AbstractText Label="AIM">We test repair.</AbstractText>
        <AbstractText Label="METHODS"/>
        <AbstractText Label="RESULT">p &lt; 0.05 and n &gt; 30.</AbstractText>
      </Abstract>
      <AuthorList>
        <Author><LastName>Doe</LastName><ForeName>Alex</ForeName>
          <AffiliationInfo><Affiliation>Example Institute</Affiliation></AffiliationInfo></Author>
        <Author><CollectiveName>Demo Group</CollectiveName></Author>
      </AuthorList>
      <PublicationTypeList><PublicationType UI="D1">Journal Article</PublicationType></PublicationTypeList>
    </Article>
    <MedlineJournalInfo>
      <Country>England</Country><MedlineTA>J Demo</MedlineTA><NlmUniqueID>0012</NlmUniqueID>
    </MedlineJournalInfo>
    <ChemicalList><Chemical><NameOfSubstance UI="D2">H<sub>2</sub>O</NameOfSubstance></Chemical></ChemicalList>
    <MeshHeadingList><MeshHeading><DescriptorName UI="D3">Humans</DescriptorName></MeshHeading></MeshHeadingList>
    <OtherID Source="X">X-7</OtherID>
    <KeywordList><Keyword>repair</Keyword></KeywordList>
    <KeywordList><Keyword>growth</Keyword></KeywordList>
  </MedlineCitation>
  <PubmedData><ArticleIdList><ArticleId IdType="pmc">PMC9</ArticleId></ArticleIdList></PubmedData>
</PubmedArticle>
"""


def make_pages_df(spark, texts):
    files = (
        {"file_id": file_id, "file_name": "a.xml", "file_text": text}
        for file_id, text in enumerate(texts)
    )
    return split_page_rows(make_dataframe(spark, files, FILE_SCHEMA))


def flatten_pages(pages):
    return records.flatten(batches.extract_page_records(pages))


def get_file_statuses(spark, texts):
    return [
        status
        for _, status in values(
            batches.audit_pages(make_pages_df(spark, texts)), "file_id", "file_status"
        )
    ]


def test_every_field_is_flattened(spark):
    assert collect_rows(
        flatten_pages(make_pages_df(spark, [page_xml(FULL_RECORD)])).drop(
            "file_id", "file_name"
        )
    ) == [
        {
            "pmid": "101",
            "pmc": "PMC9",
            "title": "Role of TP53 in repair & growth",
            "medline_ta": "J Demo",
            "pubdate": "2020",
            "authors": "Alex Doe; Demo Group",
            "affiliations": "Example Institute",
            "publication_types": "D1:Journal Article",
            "mesh_terms": "D3:Humans",
            "keywords": "repair; growth",
            "chemical_list": "D2:H2O",
            "abstract": "We test repair. p < 0.05 and n > 30.",
            "country": "England",
            "other_id": "X-7",
            "doi": "10.0000/demo.101",
            "nlm_unique_id": "0012",
        }
    ]


def test_empty_record_flattens_to_empty_strings(spark):
    rows = collect_rows(
        flatten_pages(
            make_pages_df(
                spark,
                [page_xml("<PubmedArticle/>", "<PubmedArticle> </PubmedArticle>")],
            )
        )
    )
    assert [set(list(row.values())[2:]) for row in rows] == [{""}, {""}]


def test_tags_are_stripped_and_escaped_markup_is_preserved(spark):
    cases = {
        "a &lt;i&gt;b&lt;/i&gt; <i>c</i>": "a <i>b</i> c",
        "1 &#60; 2 &#x3c;b&#62; 0": "1 < 2 <b> 0",
        "&amp;lt;": "&lt;",
        "x<a href='q\">z'>t</a>y = '>'": "xty = '>'",
        "x<a href='q&quot;&#62;z'>t</a>y": "xty",
        "\ufdd0 \ufdd0l \ufdd0e&lt; <![CDATA[\ufdd0g]]>": "\ufdd0 \ufdd0l \ufdd0e< \ufdd0g",
        "&#xFDD0;l &#64976;g": "\ufdd0l \ufdd0g",
        "<![CDATA[<b>&lt;]]><b>x</b>&lt;u>": "<b>&lt;x<u>",
        '<m:math xmlns:m="urn:m"><m:mi alt="a&gt;b">x</m:mi></m:math> + 1': "x + 1",
        "<b alt='say \"hi'>x</b> and <b alt=\"it's\">y</b>": "x and y",
        "<i>a</i> <b>b</b><!-- <![CDATA[ --><?note c?>": "a b",
        "\n \N{NO-BREAK SPACE}𝛼\t": "\N{NO-BREAK SPACE}𝛼",
    }
    actual = values(
        flatten_pages(
            make_pages_df(spark, [page_xml(article(1, title)) for title in cases])
        ),
        "file_id",
        "title",
    )
    assert [title for _, title in actual] == list(cases.values())


def test_repeated_list_elements_preserve_all_items(spark):
    list_tags = "Abstract|AuthorList|PublicationTypeList|ChemicalList|MeshHeadingList|ArticleIdList"
    record = FULL_RECORD
    for tag_pattern in ("Affiliation", list_tags):
        record = re.sub(rf"(?s)<({tag_pattern})>.*?</\1>", r"\g<0><\1/>\g<0>", record)
    flattened_df = flatten_pages(make_pages_df(spark, [page_xml(record)])).drop(
        "file_id", "file_name"
    )
    assert_same_rows(flattened_df, [brute.flatten(brute.parse_xml(record))])


def test_long_abstract_is_not_truncated(spark):
    abstract = "a <i>word</i> &lt; " * 50_000 + "end"
    flattened_df = flatten_pages(
        make_pages_df(spark, [page_xml(article(1, "", abstract))])
    )
    assert values(flattened_df, "abstract") == [("a word < " * 50_000 + "end",)]


def test_file_statuses(spark):
    valid_xml = page_xml(article(1))
    cases = {
        valid_xml: "good",
        "<PubmedArticleSet/>": "good",
        '<!-- a -->\n<PubmedArticleSet a="/>" />\n<!-- b\n</c> -->': "good",
        "<PubmedArticleSet></PubmedArticleSet\n>": "good",
        "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_xml: "good",
        valid_xml + "<!-- </PubmedArticleSet> --><?done?>": "good",
        valid_xml.replace(
            "?>",
            '?><!DOCTYPE PubmedArticleSet PUBLIC "-//X" "https://a.invalid/x.dtd">',
        ): "good",
        valid_xml.replace(
            "?>", "?><!DOCTYPE PubmedArticleSet [<!ELEMENT a (b)>]>"
        ): "good",
        None: "empty",
        " \t\r\n": "empty",
        valid_xml[:-10]: "malformed",
        valid_xml.replace("</PubmedArticleSet>", ""): "malformed",
        valid_xml + "junk": "malformed",
        valid_xml + "<PubmedArticleSet></PubmedArticleSet>": "malformed",
        valid_xml + "<other/>": "malformed",
        "junk" + valid_xml: "malformed",
        " " + valid_xml: "malformed",
        "<PubmedArticleSet>": "malformed",
        "<PubmedArticleSet/><PubmedArticleSet/>": "malformed",
        page_xml(article(1, "<i>a</b>")): "malformed",
        page_xml(article(1, "a & b")): "malformed",
        page_xml(article(1, "&nbsp;")): "malformed",
        page_xml(article(1, "\x01")): "malformed",
        '{"error": "too many requests"}': "malformed",
        "<eFetchResult><ERROR>Session expired</ERROR></eFetchResult>": "wrong_root",
        "<html><PubmedArticleSet></PubmedArticleSet></html>": "wrong_root",
        "<pubmedarticleset/>": "wrong_root",
        article(1): "wrong_root",
    }
    assert dict(zip(cases, get_file_statuses(spark, cases))) == cases


@st.composite
def edited_pages(draw):
    text = page_xml(FULL_RECORD, book_xml(5))
    start = draw(st.integers(text.index("<PubmedArticleSet>"), len(text)))
    fragment = draw(
        st.sampled_from(
            [
                "",
                "<",
                ">",
                "&",
                "/",
                '"',
                "<i>",
                "</i>",
                "<i/>",
                "<b>x</b>",
                "x",
                " ",
                "]]>",
            ]
        )
    )
    return (
        text[:start]
        + fragment
        + text[start + draw(st.sampled_from([0, 0, 0, 1, 4, 10_000])) :]
    )


@given(st.lists(edited_pages(), min_size=300, max_size=300))
def test_fuzzed_pages_match_reference_parser(spark, texts):
    files = [
        {"file_id": file_id, "file_name": "a.xml", "file_text": text}
        for file_id, text in enumerate(texts)
    ]
    assert get_file_statuses(spark, texts) == [
        brute.file_status(file) for file in files
    ]
    expected = [
        {"file_id": file["file_id"], **brute.flatten(record)}
        for file in files
        for record in brute.find_in_valid_file(file, "PubmedArticle")
    ]
    assert_same_rows(
        flatten_pages(make_pages_df(spark, texts)).drop("file_name"), expected
    )


def test_read_pages_skips_subfolders_and_other_extensions(spark, tmp_path):
    names = [
        "results0.xml",
        "b 100%.xml",
        "notes.txt",
        "results1.XML",
        "old/results0.xml",
        "run=1/results0.xml",
    ]
    folder = write_files(
        tmp_path / "my pages",
        {name: page_xml(article(pmid)) for pmid, name in enumerate(names)},
    )
    assert values(flatten_pages(read_pages(spark, folder)), "pmid", "file_name") == [
        ("0", "results0.xml"),
        ("1", "b 100%.xml"),
    ]
    assert values(
        flatten_pages(read_pages(spark, f"file://{folder}/results0.xml")), "pmid"
    ) == [("0",)]


def test_empty_or_misencoded_files_are_reported_as_invalid(spark, tmp_path):
    (tmp_path / "nothing.xml").touch()
    (tmp_path / "latin.xml").write_bytes(page_xml(article(1, "é")).encode("latin-1"))
    batch = batches.stage_folder(spark, str(tmp_path))
    assert values(batch.bad_pages(), "*") == [
        ("latin.xml", "malformed"),
        ("nothing.xml", "empty"),
    ]
    assert batch.citations().count() == 0


def test_splitting_large_pages_preserves_records_and_status(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("litsieve.sources.cutting.PIECE_BYTES", 1)
    false_boundaries = [
        "<!-- </PubmedArticle> -->",
        article(1, "<![CDATA[</PubmedArticle>]]>"),
        f"<Old>{article(2)}</Old>",
    ]
    texts = [file["file_text"] or "" for file in read_table_rows(odd_dir, "xml_files")]
    texts += [
        page_xml(article(3), *false_boundaries, *map(article, range(20))),
        f"<Other>{article(4)}{article(5)}</Other>",
    ]
    files = [
        {"file_name": f"{index}.xml", "file_text": text}
        for index, text in enumerate(texts)
    ]
    folder = write_files(
        tmp_path, {file["file_name"]: file["file_text"] for file in files}
    )

    assert read_pages(spark, folder).count() > 2 * len(files)
    batch = batches.stage_folder(spark, folder)
    expected_records = [
        record
        for file in files
        for record in brute.find_in_valid_file(file, "PubmedArticle")
    ]
    assert_same_rows(batch.citations(), map(brute.citation, expected_records))
    invalid_pages = [
        (file["file_name"], status)
        for file in files
        if (status := brute.file_status(file)) != "good"
    ]
    assert values(batch.bad_pages(), "*") == sorted(invalid_pages)

    assert get_file_statuses(spark, texts) == [
        brute.file_status(file) for file in files
    ]
    assert_same_rows(
        batches.stage_citations(make_pages_df(spark, texts)).citations(),
        map(brute.citation, expected_records),
    )


@pytest.mark.parametrize("copies", [1, 700])
def test_file_status_is_independent_of_page_size(spark, tmp_path, copies):
    def make_page_with_entities(entities, title):
        doctype = f"<!DOCTYPE PubmedArticleSet [{entities}]>"
        return page_xml(*[FULL_RECORD] * copies, article(1, title)).replace(
            "?>", f"?>{doctype}"
        )

    secret_path = write_files(tmp_path, {"secret.txt": "made up"}) + "/secret.txt"
    xml_bomb = '<!ENTITY e0 "ha">' + "".join(
        f'<!ENTITY e{n + 1} "{"&e%d;" % n * 10}">' for n in range(10)
    )
    texts = [
        make_page_with_entities('<!ENTITY unused "x">', "plain"),
        make_page_with_entities(
            '<!ENTITY a "&#946;"><!ENTITY b "<i>&a;</i>-cell">', "&b; &lt; 1"
        ),
        make_page_with_entities(
            f'<!ENTITY outside SYSTEM "file://{secret_path}">', "&outside;"
        ),
        make_page_with_entities(xml_bomb, "&e10;"),
        make_page_with_entities("", "<i>broken"),
    ]
    assert get_file_statuses(spark, texts) == [
        "good",
        "good",
        "malformed",
        "malformed",
        "malformed",
    ]
    flattened_df = flatten_pages(make_pages_df(spark, texts))
    assert flattened_df.count() == 2 * (copies + 1)
    assert values(flattened_df.filter("pmid = '1'"), "title") == [
        ("plain",),
        ("β-cell < 1",),
    ]


def test_element_names_are_case_sensitive(spark):
    texts = [
        page_xml(
            article(1).replace("PubmedArticle", "pubmedarticle"),
            article(2, "a").replace("eTitle", "etitle"),
        )
    ]
    assert values(flatten_pages(make_pages_df(spark, texts)), "pmid", "title") == [
        ("2", "")
    ]
    assert values(batches.audit_pages(make_pages_df(spark, texts)), "records") == [(1,)]


def test_hidden_files_are_read_and_file_deleted_after_listing_raises(spark, tmp_path):
    pages = read_pages(
        spark,
        write_files(
            tmp_path, {"_a.xml": page_xml(article(1)), ".b.xml": page_xml(article(2))}
        ),
    )
    assert values(flatten_pages(pages), "pmid", "file_name") == [
        ("1", "_a.xml"),
        ("2", ".b.xml"),
    ]
    (tmp_path / "_a.xml").unlink()
    with pytest.raises(Exception, match="_a.xml"):
        batches.stage_citations(pages)


def test_full_page_is_balanced_across_partitions(spark, tmp_path):
    folder = write_files(tmp_path, {"results0.xml": page_xml(*[FULL_RECORD] * 10_000)})
    records_df = batches.extract_page_records(
        read_pages(spark, folder, parallelism=5), records.KEY_ONLY
    )
    partition_sizes = [
        count
        for (count,) in values(
            records_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_500


def test_all_records_are_read_when_page_sizes_are_skewed(spark, tmp_path):
    small_pages = {f"{pmid}.xml": page_xml(article(pmid)) for pmid in range(15_000)}
    folder = write_files(
        tmp_path, {"large.xml": page_xml(*[FULL_RECORD] * 1_000), **small_pages}
    )
    assert (
        batches.stage_folder(spark, folder, parallelism=1).count_with_books() == 16_000
    )


def test_batch_counts_records_and_books_from_valid_pages(spark):
    texts = [
        page_xml(article(1), article(2), book_xml(3)),
        page_xml(book_xml(4)),
        page_xml(),
        page_xml(article(5))[:-5],
    ]
    assert batches.stage_citations(make_pages_df(spark, texts)).count_with_books() == 4


def test_write_pages_rejects_path_traversal(spark, tmp_path):
    pages = make_dataframe(
        spark, [{"file_name": "../escaped.xml", "file_text": page_xml()}], FILE_SCHEMA
    )
    with pytest.raises(Exception, match="not the name of a file in the folder"):
        write_pages(pages, str(tmp_path / "pages"))
    assert not (tmp_path / "escaped.xml").exists()
