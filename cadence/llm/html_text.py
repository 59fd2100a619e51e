"""Main text of web pages by deducing each site's template.

Pages of one host are filled-in copies of a template.  Markup and text runs are tokens, told
apart by their place in the page.  Tokens with the same occurrence vector, that is, on the same of
the host's pages, form an equivalence class.  A text run in the class of the markup around it is there
whenever that markup is, so it belongs to the template, however many other runs the markup holds;
classes nest as their markup does.  What is left
are the slots that pages fill in, and the slots of the article make up the text.  Occurrence
vectors are only compared, so a sum of hashes of pages stands for each, added up by
Spark without bringing a host's pages together.  Pages with the same text outside menus and the
like are copies of one page, and tell nothing about a template.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import rows
from cadence.operators.joins import bounded_broadcast

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?[a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_MARKS = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements and words in class, id and role that mark parts which aren't the article.
ASIDE_TAGS = frozenset("aside button dialog footer head menu nav object select svg template".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
    disqus footer gdpr login menu nav navbar navigation newsletter notice notices pagination popup promo related respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split())
HEADER_WORDS = frozenset(("header", "masthead"))  # the head of a page, but not that of an article
# In an article such words are often its subject, as in "related-work" or "social-history".  There they count only in names
# made of them and of words for layout, in an id only those for comments, and never on headings and paragraphs.
LAYOUT_WORDS = frozenset("""area articles bar block body bottom box button buttons container content footer form group header icons inline inner item items
    left links list main outer panel post posts right section slot stories thread title top unit wrap wrapper""".split())
COMMENT_WORDS = frozenset("comment comments disqus respond".split())
OWN_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
FRAMES = frozenset("html body main article".split())  # never aside by a word: it tells how the page is laid out


def _wrappers(runs: list[tuple[str, str, int, tuple[int, ...]]], heads: dict[str, set[tuple[int, ...]]]) -> tuple[int, ...]:
    """Forms and elements with an aside word that hold the article, as a class like has-sidebar may stand around it.

    ``heads`` has, for each tag that an article starts with, the marked elements around its places.
    """
    if () in heads["article"] or () in heads["main"]:
        return ()
    held: Counter[tuple[int, ...]] = Counter()
    for _, text, role, around in runs:
        held[around] += len(text) if role else 0
    found = heads["h1"] | heads["main"]
    if () not in heads["h1"]:  # else articles may be comments
        found = found | heads["article"]
    best = max(sorted(found), key=held.__getitem__, default=())
    if held[best] > held[()]:
        return best
    return () if held[()] else max(sorted(x for x in heads["form"] if len(x) == 1), key=held.__getitem__, default=())


def _aside_in_article(tag: str, marks: list[tuple[str, str]]) -> bool:
    """Whether the marks of an element within an article say that it isn't part of the text."""
    for kind, value in marks if tag not in OWN_TAGS else ():
        for name in value.strip("\"'").split():
            words = {w.lower() for w in _WORDS.findall(name)}
            if not words.isdisjoint(COMMENT_WORDS if kind.lower() == "id" else ASIDE_WORDS) and words <= ASIDE_WORDS | LAYOUT_WORDS:
                return True
    return False


def text_runs(html: str) -> list[tuple[str, str, int]]:
    """The blocks of a page with text: place in the markup, text, and 0 aside, 1 elsewhere, 2 in main, 3 in an article, 4 in one in main."""
    stack: list[tuple[str, str, int, tuple[int, ...]]] = [("", "", 1, ())]  # last: the forms and marked elements around
    runs: list[tuple[str, str, int, tuple[int, ...]]] = []
    heads: dict[str, set[tuple[int, ...]]] = {tag: set() for tag in ("h1", "main", "article", "form")}
    pieces: list[str] = []
    at = 0
    for token in _TOKENS.finditer(html):
        if token.start() > at:
            pieces.append(html[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        tag = name.lstrip("/")
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS and pieces:
            text = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                runs.append((stack[-1][1], text, *stack[-1][2:]))
        if name[0] == "/":
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and not token[3].endswith("/"):
            if tag in BLOCKS:  # a block ends an open paragraph, with what is open in it
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == "p":
                        del stack[depth:]
                    if depth >= len(stack) or stack[depth][0] in BLOCKS:
                        break
            _, path, role, around = stack[-1]
            found = _MARKS.findall(token[3]) if "=" in token[3] else []
            marks = " ".join([value for _, value in found])
            if tag in ASIDE_TAGS or role == 1 and tag == "header":
                role = 0
            elif role and (marks or tag in heads):
                words = {w.lower() for w in _WORDS.findall(marks)}
                article, before = tag == "article" or "articleBody" in marks, role
                if role >= 3:  # an article in an article may be a comment
                    aside = _aside_in_article(tag, found)
                else:
                    aside = not article and tag not in FRAMES and not (
                        ASIDE_WORDS.isdisjoint(words) and (role != 1 or HEADER_WORDS.isdisjoint(words)))
                if tag == "form" or aside:
                    around = (*around, token.start())
                elif article:
                    role = {1: 3, 2: 4}.get(role, role)
                elif role == 1 and (tag == "main" or "main" in words):
                    role = 2
                head = "article" if article else "main" if role > before else tag
                if before < 3 and head in heads:
                    heads[head].add(around)
            stack.append((tag, f"{path}/{tag}{'.' + marks if marks else ''}", role, around))
    pieces.append(html[at:])
    text = " ".join(unescape("".join(pieces)).split())
    if text:
        runs.append((stack[-1][1], text, *stack[-1][2:]))
    wrappers = _wrappers(runs, heads) if any([run[3] for run in runs]) else ()
    return [(path, text, role if not around or set(around).issubset(wrappers) else 0) for path, text, role, around in runs]


def _host(url: str | None) -> str | None:
    try:
        return urlsplit(url or "").hostname
    except ValueError:
        return None


def _code(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def site_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Template text of each host: ``host`` and ``template`` (codes of text runs at their place).

    Text is template if at least three different pages share it.
    """
    def tokens(batches):
        for batch in batches:
            found = []
            for url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                host = _host(url)
                if host and html:
                    runs = text_runs(html)
                    page = str(_code(*[text for _, text, role in runs if role]))
                    runs, seen = {(_code(path), _code(path, text)) for path, text, _ in runs}, _code(page) & 0xFFFFFFFF
                    found += [(host, place, 0, seen) for place in {place for place, _ in runs}]
                    found += [(host, place, run, seen) for place, run in runs]
            if found:
                host, place, run, seen = zip(*found)
                yield rows(host=pa.array(host), place=pa.array(place), run=pa.array(run), seen=pa.array(seen))

    vectors = (pages.select(url_col, html_col).mapInArrow(tokens, "host string, place long, run long, seen long")
               .groupBy("host", "place", "run")
               .agg(F.sum("seen").alias("vector"), F.count("*").alias("pages"), F.min("seen").alias("low"), F.max("seen").alias("high"))
               # with one or two different hashes, the sum is that of the lowest and whole steps to the highest
               .where("(vector - pages * low) % nullif(high - low, 0) <> 0"))
    classes = vectors.groupBy("host", "place", "vector", "pages").agg(F.collect_set("run").alias("runs"))
    return (classes.where(F.array_contains("runs", F.lit(0).cast("long")) & (F.size("runs") > 1))
            .groupBy("host").agg(F.flatten(F.collect_list("runs")).alias("template")))


def _region(runs: list[tuple[str, str, int]]) -> tuple[int, ...]:
    """Roles of the part with most text: the articles, or main or the whole page with the articles in them."""
    size = Counter()
    for _, text, role in runs:
        size[role] += len(text)
    articles = size[3] + size[4]
    if articles >= max(size[1], size[2]):
        return 3, 4
    return (2, 4) if size[2] >= size[1] else (1, 2, 3, 4)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page: the id, ``url`` and ``text``, one block a line.

    The slots of that part count which holds most of their text: the article elements, the main
    element or the page, all without what is aside (menus, headers, footers, adverts, forms,
    comments and the like).  Text of the site's
    template is left out, in articles too.  Character
    references are decoded and white space in a block becomes one space.  Null and empty pages
    give '', as does a page without an article's text.  Other columns are ignored.
    """
    def host(batches):
        for batch in batches:
            yield rows(page_id=batch.column(0), url=batch.column(1), html=batch.column(2),
                       host=pa.array([_host(u) for u in batch.column(1).to_pylist()], pa.string()))

    def fill(batches):
        for batch in batches:
            texts = []
            for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                runs, template = text_runs(html or ""), set(template or ())
                slots = [(path, text, role) for path, text, role in runs if role and (
                    not template or _code(path, text) not in template)]
                region = _region(slots)
                texts.append("\n".join(text for _, text, role in slots if role in region))
            yield rows(page_id=batch.column(0), url=batch.column(1), text=pa.array(texts, pa.string()))

    kind = pages.schema[id_col].dataType.simpleString()
    templates = bounded_broadcast(site_templates(pages, url_col, html_col))
    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInArrow(host, f"page_id {kind}, url string, html string, host string")
            .join(templates, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(fill, f"page_id {kind}, url string, text string"))
