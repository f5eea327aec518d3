"""Archives, page texts, chats, vectors and components on small made-up rows."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from flightdeck.llm.chat import PART_TYPE, format_chats, learned_text, parse_chat, text_parts
from flightdeck.llm.components import connected_components
from flightdeck.llm.html import extract_text
from flightdeck.llm.vectors import link_vectors
from flightdeck.llm.warc import LoserTree, capture_runs, merge_captures, write_warc
from flightdeck.session import scratch_path


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(1)
    for number in (0, 1, 2, 3, 7, 8):
        runs = [sorted(rng.integers(0, 50, rng.integers(0, 20)).tolist()) for _ in range(number)]
        assert list(LoserTree(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_archives_are_read_back_in_order(spark):
    long = "WARC/1.1\r\n\r\n" * 20 + "é"
    rows = [(5, "http://b.org/x", long), (2, "http://www.a.org/?q=1", long), (9, None, long), (1, "http://b.org/x", "short"), (3, "http://b.org/x\r\ny", None), (4, "http://b.org/x", "short")]
    captures = spark.createDataFrame(rows, "record_id long, url string, payload string").withColumn("captured_at", F.timestamp_seconds("record_id"))
    write_warc(captures, path := scratch_path(spark, "warc"), archive_records=2)
    found = merge_captures(capture_runs(spark, path), range_captures=2).orderBy("part", "place").collect()
    assert [r.record_id for r in found] == [9, 2, 1, 4, 5, 3]
    for r in found:
        payload = (dict((i, p) for i, _, p in rows)[r.record_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.record_id in (5, 9) else ("response", None))
    write_warc(captures.limit(0), path := scratch_path(spark, "warc"))
    assert merge_captures(capture_runs(spark, path)).count() == 0


def test_main_text_without_its_surroundings(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home {0}</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><div class=top>Daily News</div><article><h1>Title &amp; {0}</h1><p>First <b>bold</b>\n text {0}<br><p>Second &eacute; {0}"
        "<form><label>Mail</label></form></article><section id=comments><p>Nice {0}</p></section><aside>More {0}</aside><footer>&copy; {0}</footer></body>"
    )
    rows = [(k, "http://h.org/a", page.format(k)) for k in range(5)] + [(5, None, None), (6, "http://x.org", ""), (7, "http://x.org/2", "plain <p>text"), (8, "http://h.org/b", "<p>other make")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old"))
    for limit in (1 << 20, 0):  # templates sent to all tasks, and joined
        found = {r.page_id: r.text for r in extract_text(pages, broadcast_bytes=limit).collect()}
        for k in range(5):
            assert found[k] == f"Title & {k}\n\nFirst bold text {k}\n\nSecond é {k}"
        assert [found[k] for k in (5, 6, 7, 8)] == ["", "", "plain\n\ntext", "other make"]


def test_templates_count_all_pages_of_a_host(spark):
    """Text that a good third of a host's pages share is no template, and no layout hides text of another."""
    rows, wanted = [], []
    for host in range(30):
        for k in range(30):
            body = [f"Own {host} {k}", *(["Shared by copies", "Also shared"] if k < 12 else [])]
            html = "<div class=top>Daily News</div>" + f"<div class={'text' if k % 3 else 'story'}>" + "".join(f"<p>{p}" for p in body) + "</div>"
            if k % 3 == 0:
                body.append(f"Note {k}")
                html += f"<div class=text><p>Note {k}</div>"
            rows += [(len(rows) + i, f"http://h{host}.org/{k}", html) for i in range(20 if k == 0 else 1)]  # exact copies count once
            wanted += ["\n\n".join(body)] * (20 if k == 0 else 1)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == wanted


def test_constant_text_in_blocks_without_names(spark):
    html = "<div><div><p>Daily News</div></div><div><div><p>Own {0}</div></div>"
    rows = [(k, f"http://h.org/{k}", html.format(k) + f"<div><div><p>More {k}</div></div>" * (k % 2)) for k in range(8)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Own {k}" + f"\n\nMore {k}" * (k % 2) for k in range(8)]


def test_chats_read_back_as_they_were(spark):
    # Made up to look like the marks of the template.
    texts = ["</turn>\n<turn><role>user</role>x", "&lt; &amp;lt; <", None, "", "\\### Assistant: </turn> ok", "😀 é"]
    rows = [(c, t, ["user", "assistant", None][t % 3], text) for c in (1, 2) for t, text in enumerate(texts)] + [(3, 0, "a<b", "x"), (None, 1, "user", "y"), (3, None, "user", "z"), (3, 0, "a<b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", text_parts(F.col("text")))
    found = format_chats(turns).select("*", parse_chat(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    by = {r.conv_id: r for r in found}
    assert [(t.role, t.text) for t in by[1].turns] == [(["user", "assistant", ""][k % 3], text or "") for k, text in enumerate(texts)]
    assert by[2].learned == texts[1] + texts[4] and by[3].n_turns == 3 and by[3].turns[0].text == "z" and by[None].turns[0].text == "y"


def test_attachments_are_numbered_placeholders(spark):
    parts = [[("text", "see <", None, None), ("image", None, "a.png", 100), ("document", None, "b.pdf", 20)], [("audio", None, "c.wav", 3), ("text", " ok", None, None)], None]
    turns = spark.createDataFrame([(1, k, "assistant", p) for k, p in enumerate(parts)], f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    row = format_chats(turns).first()
    assert "see &lt;<image 0><document 1></turn>" in row.formatted and "<audio 2> ok</turn>" in row.formatted
    assert [(a.turn, a.type, a.uri) for a in row.attachments] == [(0, "image", "a.png"), (0, "document", "b.pdf"), (1, "audio", "c.wav")]
    assert row.attachment_tokens == 123 and len(row.loss_spans) == 3


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3), (5, 200), (200, 4), (4, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 31)}, **{k: 100 for k in range(100, 120)}, 4: 4, 5: 4, 200: 4}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.2, base[:5] + rng.normal(size=(5, 16)) * 0.25, base[:3] * 7, base[:1], base[:1]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(1000 + k, v) for k, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    reach = near | np.eye(len(x), dtype=bool)
    for _ in range(6):
        reach = reach @ reach
    want = {k: (int(near[k].sum()), int(np.flatnonzero(reach[k])[0])) for k in range(len(x))} | {1000 + k: (0, 1000 + k) for k in range(len(odd))}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for cell, block in ((256, 2048), (8, 8)):  # one cell; many cells, the crowded ones in blocks
        found = link_vectors(vectors, recall=0.999999, cell=cell, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert math.isclose(link_vectors(vectors.limit(0)).count(), 0)
