"""Generate the small synthetic training set that the main-text classifier uses by default.

Pages are generated from hand-labelled layouts. ``{a-b}`` is a placeholder for a to b words of main
text, and ``[a-b]`` for boilerplate. A parenthesized group is repeated zero to three times. The
classifier uses word counts, never the words themselves.
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.frames import create_small_table

_MENU = (
    "<ul><li><a href=/>[1-2]</a><li><a href=/>[1-3]</a>(<li><a href=/>[1-4]</a>)</ul>"
)
_TEASERS = "<ul><li><a href=/>[3-12]</a><li><a href=/>[3-12]</a>(<li><a href=/>[3-25]</a>)</ul>"
_LINK_ROW = (
    "<div><a href=/>[1-2]</a> <a href=/>[1-3]</a> <a href=/>[2-3]</a> [1-2]</div>"
)
_PROSE = """<p>{25-300}<p>{25-120} <a href=/>{1-6}</a>(<h2>{1-8}</h2><p>{25-200})
    (<p>{3-20}<p>{25-90})"""
_BODY = """(<p>{1-6})(<p>{1-400})(<p>{1-30} <a href=/>{1-8}</a>)(<h2>{1-9}</h2><p>{5-150})
    (<ul><li>{1-9}<li>{1-20}</ul>)(<p>{2-60}<p><a href=/>{1-9}</a><p>{2-60})
    (<table><tr><td>{1-2}<td>{1-4}</table>)(<blockquote>{4-50}</blockquote>)"""

_LAYOUTS = (
    f"""<header><h1>[1-4]</h1>(<p>[3-14])</header><nav>{_MENU}</nav>
        <article><h1>{{1-14}}</h1>{_BODY}</article><footer>(<p>[1-70]){_LINK_ROW}</footer>""",
    f"""<nav>{_MENU}</nav>(<div class=ad>[1-90]</div>)<article>(<h1>{{1-12}}</h1>)(<p>{{1-900}})
        </article><footer>[1-90]</footer>""",
    f"""(<div class=cookie-notice>[10-70]</div>)<main><h1>{{2-12}}</h1>{_BODY}
        (<aside>(<h3>[1-4]</h3>)<p>[4-120]</aside>){_BODY}(<form><p>[2-30]</form>)
        <section id=comments><h2>[1-3]</h2>(<article><p>[1-4]<p>[2-200]</article>)</section>
        </main>""",
    f"""{_MENU}(<div>[1-60]</div>)<article><header><h1>{{2-12}}</h1></header>{_BODY}<p>{{5-90}}
        (<div class=share>{_LINK_ROW}</div>){_TEASERS}</article>
        (<h3>[1-5]</h3><div>[2-150]</div>)""",
    f"""<div id=menu>{_MENU}</div><div class=post><h2>{{2-12}}</h2>{_BODY}</div>
        <div class=sidebar>(<h3>[1-3]</h3><p>[10-90]){_TEASERS}</div>
        <div class=footer>[3-40]</div>""",
    f"""{_MENU}(<div>[1-5]</div>{_LINK_ROW})<h1>{{2-12}}</h1>{_PROSE}{_TEASERS}
        (<h3>[1-4]</h3>{_TEASERS}){_LINK_ROW}<div>[2-14]</div>""",
    f"""<table><tr><td>[1-6]<td>{_LINK_ROW}<tr><td>{_MENU}<td><h2>{{2-9}}</h2>{_PROSE}</table>
        {_LINK_ROW}(<div>[2-12]</div>)""",
    f"""<header>[1-9]</header><nav>{_MENU}</nav><div><h1>{{1-12}}</h1>{_PROSE}(<p>{{2-20}})</div>
        (<aside>[5-90]</aside>)<footer>[3-40]</footer>""",
    f"{_MENU}(<h1>{{2-12}}</h1>)<div>{{25-900}}</div>{_LINK_ROW}(<div>[2-12]</div>{_TEASERS})",
    "(<h1>{1-10}</h1>)<p>{1-200}(<p>{1-40})",
)


def labelled_pages(spark: SparkSession, pages_per_layout: int = 30) -> DataFrame:
    """Return ``(html, main_blocks)``: synthetic pages and the text of their main content blocks."""
    rng = random.Random(0)
    pages = [
        _generate_page(layout, rng)
        for layout in _LAYOUTS
        for _ in range(pages_per_layout)
    ]
    return create_small_table(spark, pages, "html string, main_blocks array<string>")


def _generate_page(layout: str, rng: random.Random) -> tuple[str, list[str]]:
    def fill_placeholder(match: re.Match) -> str:
        min_words = int(match[2])
        max_words = int(match[3])
        count = int(min_words * ((max_words + 1) / min_words) ** rng.random())
        return " ".join(["main" if match[1] == "{" else "other"] * count)

    while "(" in layout:
        layout = re.sub(
            r"\(([^()]*)\)", lambda match: match[1] * rng.randrange(4), layout
        )
    html = re.sub(r"([{\[])(\d+)-(\d+)[}\]]", fill_placeholder, layout)
    return html, re.findall(
        r"(?<=>)main[ a-z]*?(?=\s*(?:<|$))", re.sub("</?a( [^>]*)?>", "", html)
    )
