"""Page text extraction and archive revisits on small made-up pages and captures."""

from pyspark.sql import functions as F

from streamtally.llm import html_text, revisits


def page(article: str, notice: str = "All rights reserved") -> str:
    return (f"<html><head><title>t</title></head><body><nav><ul><li>Home</ul></nav><!-- <p>no</p> -->"
            f"<div class='plain'><div>{notice}</div><section>{article}</section></div><script>'<p>x</p>'</script>"
            f"<div class='reader-comments'><p>First!</p></div><footer>Imprint</footer></body></html>")


def test_template_text_is_deduced_from_the_site(spark):
    rows = [(i, f"http://a.example/{i}", page(f"<p>Story {i} &amp; more<p>Its  end<br>at {i}")) for i in range(12)]
    odd = [(50, "http://b.example/", "<article><h1>Head</h1><p>Body</article><p>outside"), (51, None, None), (52, "x", "")]
    found = html_text.extract_main_text(spark.createDataFrame([*rows, *odd], "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[3] == "Story 3 & more\n\nIts end at 3"
    assert texts[50] == "Head\n\nBody" and texts[51] == texts[52] == "" and len(texts) == 15
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_notices_on_some_pages_are_template_text(spark):
    def story(i: int) -> str:
        return f"<h2>Summary</h2><p>Story {i}" if i % 3 else f"<p>Story {i}"

    rows = [(i, f"http://a.example/{i}", page(story(i)).replace(
        "<section>", "<div>Our shop has moved</div><section>" if i % 2 else "<section>")) for i in range(24)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Summary\n\nStory {i}" if i % 3 else f"Story {i}" for i in range(24)}


def test_quotes_in_tags_and_subjects_of_sections_drop_no_text(spark):
    page = ("<article><p title=it's>One</p><p data-x='a>b' class = \"c>d\">Two's</p><section id=search>Three</section>"
            "<div class='social-history'>Four</div><div class='comments'>no</div><div class='ad banner'>no</div></article>")
    found = html_text.extract_main_text(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string"))
    assert found.first().text == "One\n\nTwo's\n\nThree\n\nFour"


def test_copies_of_an_article_keep_their_text(spark):
    head = "<head><meta charset='utf-8'></head><nav><ul><li>Home</ul></nav>"
    plain = f"{head}<div id='post-7'><div><p>Same story</div><section>told again</section></div>"
    marked = f"{head}<article><p>Same story</article><div>Visit "
    rows = [(i, f"http://a.example/?from={i}", plain + f"<footer>{i}</footer>") for i in range(12)]
    rows += [(20 + i, f"http://b.example/{i}", f"{marked}{i}</div>") for i in range(12)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {(r.page_id < 20, r.text) for r in found.collect()} == {(True, "Same story\n\ntold again"), (False, "Same story")}


def test_marked_parts_with_template_text_only_are_no_article(spark):
    rows = [(i, f"http://a.example/{i}", f"<nav><ul><li>Home</ul></nav><article><h1>Story {i}</h1><p>Told here</article>"
             "<div><article><p>Become a member</article></div>") for i in range(12)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story {i}\n\nTold here" for i in range(12)}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.example/x#top", "2026-05-01 10:00:00", 200, {"ETag": '"1"', "Date": "a", "Content-Type": "text/html"}, "one"),
        (2, "https://a.example:443/x", "2026-05-01 10:30:00", 304, {"etag": 'W/"1"', "Date": "b", "Content-Type": "no"}, None),
        (3, "http://a.example/x", "2026-05-03 10:00:00", 200, {"ETag": '"2"'}, "two"),
        (4, "http://a.example/x", "2026-05-04 10:00:00", 304, {"ETag": '"1"'}, None),
        (5, "http://a.example/x", "2026-05-05 10:00:00", 304, {"ETag": '"2"'}, None),
        (6, "http://a.example/x", "2026-04-01 10:00:00", 304, {"ETag": '"1"'}, None),
        (7, None, None, 304, None, None), (8, "http://a.example/x", "2026-05-06 10:00:00", 404, {}, "gone"),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, at string, status int, headers map<string,string>, body string")
    captures = frame.withColumn("captured_at", F.to_timestamp("at"))
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.refers_to, r.body) for i, r in found.items()} == {
        2: ("resolved", 1, "one"), 4: ("changed", None, None), 5: ("resolved", 3, "two"),
        6: ("missing", None, None), 7: ("missing", None, None)}
    assert found[2].headers == {"etag": 'W/"1"', "date": "b", "content-type": "text/html"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0
    # All captures delivered again: revisits double, but each has one answer.
    twice = revisits.resolve_revisits(captures.union(captures))
    assert {(r.record_id, r["count"]) for r in twice.groupBy("record_id").count().collect()} == {(i, 2) for i in found}
