from dataclasses import replace

from clubledger.llm.chat_format import INST, Renderer, Template, format_conversations

TURNS = [("user", "one"), ("assistant", "two"), ("user", "three"), ("assistant", "four"), ("user", "five"), ("user", "six")]  # made up


def test_rewritten_output_is_seen_with_the_lookback_of_the_default_template(spark):
    closing = replace(INST, render=lambda turns: INST.render(turns) + "<end>" if turns else "")
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(TURNS)], "conv_id long, turn long, role string, text string")
    got = {r.position: r.rewrites for r in format_conversations(rows, closing).collect()}
    assert got == {i: i > 0 for i in range(len(TURNS))}
    assert not any(r.rewrites for r in format_conversations(rows).collect())


def test_a_template_sees_as_many_earlier_turns_as_it_looks_back():
    def render(turns):
        return "".join("(" + ",".join(text for _, text in turns[max(0, i - 3):i + 1]) + ")" for i in range(len(turns)))

    renderer = Renderer(Template(render, lookback=3))
    segments = [renderer.add(turn) for turn in TURNS]
    assert segments == [(render(TURNS[:i + 1])[len(render(TURNS[:i])):], False) for i in range(len(TURNS))]
