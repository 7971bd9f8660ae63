"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from lakelens.operators import sessions as S
from lakelens.plans import catalog
from lakelens.workspace import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_client_filter_reaches_the_scan_and_pages_are_bounded(spark, sf001):
    text = plan_text(catalog.catalog_entitled_page(spark, sf001, client_id="cli_x", limit=10))
    assert "EqualTo(client_id,cli_x)" in text
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<client_id:string,agent_id:string>" in text


def test_running_totals_split_sessions_into_seq_ranges(spark, sf001):
    text = plan_text(S.running_totals(read_table(spark, sf001, "captures")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments:") and "row_number()" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_status_does_not_shuffle_message_text_for_counting(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    text = plan_text(S.message_state(messages))
    blocks = [b for b in text.split("\n\n") if b.startswith("(") and b.splitlines()[0].endswith(") Exchange")]
    inputs = [line for b in blocks for line in b.splitlines() if line.startswith("Input")]
    assert inputs
    # exchanges carry session ids, 32-byte row digests and per-session partial buffers, never raw message text
    assert not any("content#" in line for line in inputs)
    assert any("_row#" in line and line.startswith("Input [2]") for line in inputs)
