"""Page text, page language and stand-ins for personal data.  All pages, people and credentials are made up."""

import re
import time

import pytest
from motionframe.llm.html_text import extract_text, visible_text
from motionframe.llm.language import identify, learn_languages
from motionframe.llm.surrogates import assign, replace_personal_data


def test_layout_of_lists_tables_and_hidden_parts():
    page = """<title>no</title><body><ul><li>One<li>Two<ol start=3><li>a<li>b</ol></ul><p>Some <b>bold</b>
      text<br>next<p>A &amp; B<span style="display: none">no</span><script>no</script>
      <table><tr><th>Name<th>N<tr><td>apples<td>12<tr><td rowspan=2>x<td>1<tr><td>2</table><pre>a  b
   c</pre><div hidden>no</div><div>d1</div><div>d2"""
    assert visible_text(page).split("\n") == [
        *("- One", "- Two", "  3. a", "  4. b", "", "Some bold text", "next", "", "A & B", ""),
        *("Name    N", "apples  12", "x       1", "        2", "", "a  b", "   c", "", "d1", "d2"),
    ]


def test_head_without_end_tag():
    assert visible_text("<html><head><title>T</title><h1>Hi</h1><p>Text") == "Hi\n\nText"
    assert visible_text("<head>\n<meta charset=utf-8><script>no</script>\nText <b>here</b>") == "Text here"
    assert visible_text("<head><noscript><p>no</p></noscript><style>no</style></head><body>Text") == "Text"


def test_text_between_the_parts_of_a_table():
    assert visible_text("<table><tr><form><td>a<td>b</form></tr><form><tr><td>c<td>d</form></table>") == "a  b\nc  d"
    assert visible_text("x<table>Some <b>bold</b> text<tr>loose<td>a</td><div>more</div><td>b</table>y").split("\n") == ["x", "Some bold text", "loose", "more", "", "a  b", "", "y"]
    assert visible_text("<table><td>a<td>b<tr><td>c<table><tr><td>in</table></table>").split("\n") == ["a   b", "c", "", "in"]
    assert visible_text("<table><tr><td>a<tr><table><tr><td>b</table>") == "a\n\nb"


def test_formulas_and_drawings():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn> <mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>"
    assert visible_text(f"<p>If {formula}, stop") == "If x=1/2, stop"
    drawing = "<svg><title>no</title><defs><text>no</text></defs><g><path d=''/><text>Jan</text><text>Feb <tspan>1</tspan></text></g>no</svg>"
    assert visible_text(f"<p>Sales {drawing} rose") == "Sales Jan Feb 1 rose"
    assert visible_text("<div><a><svg/>Home</a> <math/>page</div>") == "Home page"
    assert visible_text("<div><svg><path><p>Text</div>") == "Text"


def test_what_browsers_hide():
    page = "<details>no<summary>More</summary><p>no</details><details open><summary>Less</summary>yes</details><dialog>no</dialog><dialog open>Hello</dialog>"
    assert visible_text(page).split() == ["More", "Less", "yes", "Hello"]
    assert visible_text("<noframes>no</noframes><ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>") == "漢kan"


def test_text_and_time_stay_in_proportion_to_the_page():
    article, row = "word " * 25_000, "<tr><td>a<td>b"
    page = f"<table>{row * 2000}<tr><td>{article}<td>c</table>"
    assert len(visible_text(page)) < 2 * len(page) and visible_text(page).count("a  b") == 2000
    diagonal = "".join(f"<tr><td colspan={k}><td>{'x' * 50}" for k in range(1, 900))
    spans = "<tr>" + "<td colspan=1000 rowspan=65534>x" * 5000 + "<tr><td>y" * 100
    for page in (f"<table>{diagonal}</table>", f"<table>{spans}</table>"):
        assert len(visible_text(page)) < 10 * len(page)
    start = time.process_time()
    for page in ("<div>" * 100_000, "<p><button>" + "<div>" * 100_000, "<ul><li>" + "<b><i>" * 50_000, "</b>" * 100_000):
        assert visible_text(page + "end").strip("- ") == "end"
    assert time.process_time() - start < 30


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<div>" * 3000 + "deep"), (4, "u", "<table><tr><td>" * 200 + "x"), (4, "u", "</p></td><li>&nbsp;&bogus; <")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 5 and found[0].text is None and found[1].text == "" and found[2].text == "deep" and found[3].text == "x"


def test_evidence_decides_where_text_does_not(spark):
    english, german = "the cat and the dog went over there with them", "der hund und die katze gehen nicht über das feld"
    docs = spark.createDataFrame([(english, "en")] * 5 + [(german, "de")] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    page = lambda text, lang="": f"<html{lang}><body>{text}"
    rows = [(k, f"https://www.a.example.org/{k}", page(english, " lang='en-GB'")) for k in range(20)]
    rows += [(100 + k, f"https://b.example.net/de/{k}", page(german, " lang=de")) for k in range(20)]
    rows += [(200, "https://b.example.net/x", page("123")), (201, "http://[broken", page("123", " lang=de")), (202, None, None)]
    rows += [(203, None, f"<!--{' ' * 200_000}-->" + page("123", " lang=de"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rows = identify(pages, *learn_languages(docs)).collect()
    found = {r.page_id: r.lang for r in rows}
    assert len(found) == 44 and {r.declared for r in rows if r.page_id == 203} == {"de"}
    assert all(found[k] == ("en" if k < 100 else "de") for k in found if k != 202)
    assert {r.lang for r in identify(pages, *learn_languages(docs.where("false"))).collect()} == {None}


def test_stand_ins_keep_kind_format_and_identity(spark):
    rows = [
        (1, "Mr. John Smith met Mrs Smith. Call +1 (663) 555-6869 or +16635556869, mail Jo.Smith1@mail.example.com"),
        (2, 'token = "04dbebab91ab85687d33" from 97.51.17.173. Card 4845168114407329, 4845-1681-1440-7329; JO.SMITH1@MAIL.EXAMPLE.COM'),
        (3, None),
        (4, ""),
        (5, "Version 4.0 of 12 pages, 1999."),
    ]
    found = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert [found[k].text for k in (3, 4, 5)] == [None, "", rows[4][1]]
    name = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+)\. Call (\+\d \(\d{3}\) \d{3}-\d{4}) or (\+\d{11}), mail (\S+@\S+)", found[1].text)
    assert name and name[2] == name[3] != "Smith" and re.sub(r"\D", "", name[4]) == re.sub(r"\D", "", name[5]) != "16635556869"
    other = re.fullmatch(r'token = "([0-9a-f]{20})" from (\d+\.\d+\.\d+\.\d+)\. Card (\d{16}), (\d{4}-\d{4}-\d{4}-\d{4}); (\S+)', found[2].text)
    assert other and other[3] == other[4].replace("-", "") != "4845168114407329" and other[5].lower() == name[6]


@pytest.mark.parametrize(
    "text",
    [
        "Password: ________",
        "token = ++++////----____",
        "a.b@" + "x." * 20_000 + "org",
        "x." * 20_000 + "y@example.com",
        "Mr. " + "J. " * 20_000 + "Smith",
        "Dr. " * 20_000 + "Smith",
        "Mr. Smith" + " Smith" * 20_000,
        "Mr. Smith" + "-Smith" * 20_000,
    ],
    ids=lambda text: text[:12],
)
def test_long_runs_and_blanks_end(spark, text):
    """Made-up texts: blanks to fill in, and entities of many thousand parts."""
    found = replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert (found.text == text) == (found.n_replaced == 0) == (text[:5] in ("Passw", "token"))


def test_formats_without_a_free_stand_in_grow(spark):
    # made-up secrets that use up all ten stand-ins of their format
    rows = [(k, f"token={k}_______") for k in range(10)]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len({r.text for r in found} | {text for _, text in rows}) == 20


def test_rare_and_many_languages_are_kept(spark):
    # made-up languages, each with an alphabet of its own
    text = lambda k: " ".join(chr(0x4E00 + 40 * k + n % 40) * 2 for n in range(200))
    docs = spark.createDataFrame([(text(0), "l0")] * 400 + [(text(k), f"l{k}") for k in range(1, 300)], "text string, lang string")
    pages = spark.createDataFrame([(k, f"https://h{k}.example.org", f"<p>{text(k)}") for k in range(300)], "page_id long, url string, html string")
    found = identify(pages, *learn_languages(docs)).collect()
    assert len(found) == 300 and all(r.lang == f"l{r.page_id}" for r in found)


def test_account_and_phone_formats(spark):
    # made up or published as examples; none is anyone's
    accounts = """DE89370400440532013000|DE89 3704 0044 0532 0130 00|GB29NWBK60161331926819|GB29 NWBK 6016 1331 9268 19|FR1420041010050500013M02606
        |FR14 2004 1010 0505 0001 3M02 606|ES91 2100 0418 4502 0005 1332|NO93 8601 1117 947|BE68539007547034|MU17 BOMM 0101 1010 3030 0200 000M UR"""
    phones = """06 12 34 56 78|06.12.34.56.78|+33 6 12 34 56 78|663 555 6869|1 663 555 6869|+1 663 555 6869|020 7946 0958|07700 900123|+44 (0)20 7946 0958
        |+44 20 7946 0958|030 1234567|0171/1234567|(030) 1234567|+49 30 12345678|612 345 678|612 34 56 78|91 123 45 67|+34 612 345 678|8 912 345-67-89|8 (912) 345-67-89|+7 912 345-67-89"""
    written = [x.strip() for x in f"{accounts}|{phones}".split("|")]
    kept = ["On 01.02.2003 12:30", "from 05-06-2019 to 07-06-2019", "pi is 3.14159265", "1 234 567 people", "AT61 1904 3002 3457 3201 IS"]
    rows = [(k, f"Use {x} or 2 others") for k, x in enumerate(written)] + [(100 + k, x) for k, x in enumerate(kept)]
    found = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for k, x in enumerate(written):
        new = re.fullmatch(r"Use (.*) or 2 others", found[k].text)[1]
        assert found[k].n_replaced == 1 and re.sub(r"\w", "", new) == re.sub(r"\w", "", x), (x, new)
        assert new[-3:] != x[-3:] or new[-6:-3] != x[-6:-3], (x, new)
    assert [found[100 + k].text for k in range(4)] == kept[:4] and found[104].text.endswith(" IS")


def test_people_are_replaced_without_their_title_too(spark):
    rows = [
        (1, "Smith? Mr. John Smith called. John Smith said that SMITH and Smithson met; Smith's car left."),
        (2, "John Smith is not titled here."),
        (3, "Frau Dr. Anna Schmidt und Prof. K. Weber. Weber fragt Anna, M. Dupont et Профессор Иванов. Иванов"),
    ]
    found = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first = re.fullmatch(r"(\w+)\? Mr\. (\w+) \1 called\. \2 \1 said that (\w+) and Smithson met; \1's car left\.", found[1].text)
    assert first and first[1] != "Smith" and first[2] != "John" and first[3] == first[1].upper() and found[1].n_replaced == 5
    assert found[2].text == rows[1][1]
    third = re.fullmatch(r"Frau Dr\. (\w+) (\w+) und Prof\. K\. (\w+)\. \3 fragt \1, M\. (\w+) et Профессор (\w+)\. \5", found[3].text)
    assert third and not set(third.groups()) & {"Anna", "Schmidt", "Weber", "Dupont", "Иванов"}


def test_stand_ins_are_distinct(spark):
    names = [("name-latin-f", f"Name{k}") for k in range(120)] + [("name-latin-f", "Anna")]
    found = assign(spark.createDataFrame(names, "kind string, canonical string"), "key").collect()
    assert len(found) == len({r.stand_in for r in found}) == 121
    assert not {r.stand_in for r in found} & {n for _, n in names}
