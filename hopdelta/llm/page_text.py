"""Main text of web pages, by a consensus of each host's pages.

Pages of one host share a layout.  Each page votes for the generalised path (tags
with their classes, digits levelled) of the smallest container that holds its
whole article.  Spark counts the votes per host, and every page is extracted again
at its host's winning path, so boxes that only some pages have around or beside
their article don't get in.  A page uses its own container if the winning path
holds nothing, or not its heading and most of its prose, or if it has no host.
"""

import html
import os
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.llm.columns import free_name, value_column
from hopdelta.session import checkpoint_root

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)", re.DOTALL
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements whose content is never text of the page; it ends at their end tag only.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
#: Elements that hold blocks and give paths their steps.
CONTAINERS = {"body", "main", "article", "section", "div", "td", "aside", "nav", "header", "footer", "form", "center"}
#: Elements that end the text before them.
BLOCKS = CONTAINERS | set(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html "
    "button legend li menu ol option p pre search select summary table tbody tfoot th thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are not article text, whatever their class.
BESIDE = set("nav footer aside form menu head dialog search select button fieldset".split())
#: Class, id and role words of menus, notices, adverts, comments and the like.
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo promoted promotion recommended related replies respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets contentinfo complementary".split()
)
#: Words that say where such a part is or what it is made of, and nothing about what it holds.
PLAIN_WORDS = set(
    "area bar block bottom box buttons card cards container desktop fixed form global inner item items left links list "
    "main mobile outer page panel post posts right row section site slot sticky thread top unit wrap wrapper".split()
)


#: Of these, the ones for what readers write, which may well be longer than the article.
DISCUSSION = {"comment", "comments", "disqus", "replies", "respond"}


def beside_words(names: str) -> tuple[set[str], bool]:
    """The words of menus, adverts and the like among names, and whether there are no other names.

    A name of several words counts if all of them are of this kind or plain:
    ``site-header`` does, but ``share-price`` and ``no-sidebar`` don't.
    """
    found, only = set(), True
    for name in names.lower().split():
        parts = {part for part in re.split(r"[^a-z]+", name) if part}
        if parts & BESIDE_WORDS and parts <= BESIDE_WORDS | PLAIN_WORDS:
            found |= parts & BESIDE_WORDS
        else:
            only = False
    return found, only


class Element:
    __slots__ = ("tag", "path", "beside", "parent", "article", "words", "only", "doubtful", "prose", "holds_article")

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        names = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if len(attributes) > 1 else {}
        words, self.only = beside_words(" ".join(names.values())) if names else (set(), True)
        self.tag, self.parent = tag, parent
        #: The innermost article or main element around this one, or itself.
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.beside = (tag in BESIDE and tag != "form") or (tag == "header" and not self.article)
        #: What its names say it is, if that isn't the article; a form may be around a whole page.
        self.words = words | ({"form"} if tag == "form" else set())
        #: The innermost element around this one, or itself, that such words put in doubt.
        in_doubt = self.words and tag not in ("body", "html", "main", "article")
        self.doubtful = self if in_doubt else parent and parent.doubtful
        self.prose, self.holds_article = 0, False
        self.path = parent.path if parent else ""
        if tag in CONTAINERS:
            step = ".".join([tag, *re.sub(r"\d+", "0", names.get("class", "")).lower().split()])
            self.path = f"{self.path}>{step}" if self.path else step


class Blocks:
    """Walks a page's tags and collects its text blocks.

    ``found`` has (text, element, characters inside links) of each block outside
    elements that are beside the article by their tag.  White space within a block
    is one space; line breaks inside it count as such.
    """

    def __init__(self, page: str):
        self.found: list[tuple[str, Element, int]] = []
        self.element = self.root = Element("html", "", None)
        self.beside = 0  # open elements that are beside the article
        self.parts: list[str] = []
        self.linked, in_link, at = 0, False, 0
        while at < len(page):
            m = TOKEN.search(page, at)
            text = page[at : m.start() if m else len(page)]
            self.parts.append(text)
            self.linked += len(text) * in_link
            if m is None:
                break
            at, tag, closes = m.end(), (m[2] or "").lower(), bool(m[1])
            if tag in RAW and not closes:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            elif tag == "a":
                in_link = not closes
            elif tag == "br":
                self.parts.append(" ")
            elif tag in BLOCKS:
                self.end_block()
                if closes:
                    self.leave(tag)
                elif tag not in ("hr", "html"):
                    self.enter(tag, m[3])
        self.end_block()

    def end_block(self) -> None:
        if self.parts and not self.beside and (text := " ".join(html.unescape("".join(self.parts)).split())):
            self.found.append((text, self.element, self.linked))
        self.parts, self.linked = [], 0

    def enter(self, tag: str, attributes: str) -> None:
        if tag in ("p", "li") and self.element.tag == tag:
            self.leave(tag)
        self.element = Element(tag, attributes, self.element)
        self.beside += self.element.beside

    def leave(self, tag: str) -> None:
        """Close the nearest open element with this tag and all inside it.

        An end tag never closes a container of another kind around it.
        """
        opened = self.element
        while opened is not self.root and opened.tag != tag:
            if opened.tag in CONTAINERS and tag not in CONTAINERS:
                return
            opened = opened.parent
        if opened is self.root:
            return
        while self.element is not opened.parent:
            self.beside -= self.element.beside
            self.element = self.element.parent


def around(element: Element | None) -> Iterator[Element]:
    """The elements around this one, or itself, that their words put in doubt."""
    at = element and element.doubtful
    while at:
        yield at
        at = at.parent and at.parent.doubtful


def blocks(page: str) -> list[tuple[str, Element, int]]:
    """The page's text blocks that aren't beside the article.

    An element whose words put it in doubt counts as beside the article, unless it
    holds the page's main article element, the one with the most prose, or most of
    the page's prose.  That must be all
    of it if the words are those of a discussion, or if it has no other words and
    there is an article element elsewhere, which may be shorter than an advert.
    A header with the article's heading stays too.
    """
    found = Blocks(page).found
    total, elsewhere, articles = 0, False, Counter()
    for text, element, linked in found:
        prose = max(0, len(text) - 2 * linked)
        total += prose
        for at in around(element):
            at.prose += prose
            if at.words == {"header"} and element.tag in HEADINGS and (element.article or not linked):
                at.holds_article = True
        if element.article and not element.article.words:
            elsewhere |= not element.article.doubtful
            articles[element.article] += prose
    if articles:
        for at in around(articles.most_common(1)[0][0]):
            at.holds_article = True

    def stays(at: Element) -> bool:
        whole = at.words & DISCUSSION or (at.only and elsewhere)
        return at.holds_article or (at.prose == total > 0 if whole else 2 * at.prose > total)

    return [block for block in found if all(map(stays, around(block[1])))]


def is_label(text: str, element: Element) -> bool:
    """Whether a block is one short word outside a heading, such as the name of a button."""
    return len(text) < 12 and text.isalnum() and element.tag not in HEADINGS


def article_elements(found: list[tuple[str, Element, int]]) -> list[Element]:
    """Where the article's blocks are: prose and headings, or all blocks if there are none.

    Blocks that are mostly links and single words don't count, except a linked
    heading right before the text.  If article or main elements hold most of the
    text, what is outside them doesn't count either.
    """
    sure = [i for i, (text, e, linked) in enumerate(found) if 2 * linked < len(text) and not is_label(text, e)]
    if sure and found[sure[0]][1].tag not in HEADINGS:
        sure = [i for i in range(sure[0]) if found[i][1].tag in HEADINGS][-1:] + sure
    chosen = [found[i] for i in sure] or found
    marked = [(text, e) for text, e, _ in chosen if e.article]
    if 2 * sum(len(text) for text, _ in marked) > sum(len(text) for text, _, _ in chosen):
        return [e for _, e in marked]
    return [e for _, e, _ in chosen]


def best_path(found: list[tuple[str, Element, int]]) -> str | None:
    """The path of the smallest container that holds the whole article, heading included.

    An article or main element around that container is taken instead.  The path
    is empty if only the page itself holds everything, and None without blocks.
    """
    elements = article_elements(found)
    if not elements:
        return None
    steps = [path.split(">") for path in {e.path for e in elements}]
    shared = os.path.commonprefix(steps)
    path, article = ">".join(shared), elements[0].article
    return article.path if article and is_inside(path, article.path) else path


def is_inside(path: str, outer: str) -> bool:
    return not outer or path == outer or path.startswith(f"{outer}>")


def text_at(found: list[tuple[str, Element, int]], path: str | None) -> str:
    """The blocks inside containers with this path, one a line; an empty path holds all."""
    return "" if path is None else "\n".join(text for text, e, _ in found if is_inside(e.path, path))


def extract_text(row: dict) -> str:
    """The text at the host's path, or at the page's own if its article isn't all at the former.

    That is so if the heading or most of the prose is elsewhere.  A page without a
    heading follows its host wherever the host's path holds anything.
    """
    found = blocks(row["html"] or "")
    own, shared = best_path(found), row["path"]
    if own is None or shared is None or shared == own:
        return text_at(found, own)
    heading = next((e for e in article_elements(found) if e.tag in HEADINGS), None)
    if heading:
        prose = [(max(0, len(text) - 2 * linked), is_inside(e.path, shared)) for text, e, linked in found]
        whole = 2 * sum(size for size, inside in prose if inside) > sum(size for size, _ in prose)
        return text_at(found, shared if whole and is_inside(heading.path, shared) else own)
    return text_at(found, shared) or text_at(found, own)


def host(url: str):
    """The lower-case host of a URL column; null without one."""
    found = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and its winning ``path``: the one most of its pages vote for.

    Of equal votes, the path first in the alphabet wins.
    """
    vote = value_column("string", lambda: lambda text: best_path(blocks(text or "")))
    votes = (
        pages.select(host(url).alias("host"), vote(F.col(page)).alias("path"))
        .where("host IS NOT NULL AND path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def extract_pages(
    pages: DataFrame, url: str = "url", page: str = "html", max_broadcast_hosts: int = 200_000
) -> DataFrame:
    """Add ``text``, the main text of every page; other columns stay.

    Null, empty and malformed pages give what text they hold, at least ``""``.
    An existing ``text`` column is replaced.  The hosts' paths are counted and
    checkpointed; they go to every executor while they are few, and are joined by
    host beyond that.
    """
    checkpoint_root(pages.sparkSession)
    of_host, winner = free_name(pages, "page host"), free_name(pages, "page path")
    paths = host_paths(pages, url, page).select(F.col("host").alias(of_host), F.col("path").alias(winner))
    paths = paths.checkpoint()
    if paths.count() <= max_broadcast_hosts:
        paths = F.broadcast(paths)
    extract = value_column("string", lambda: extract_text)
    located = pages.join(paths, host(url) == F.col(of_host), "left")
    text = extract(F.struct(F.col(page).alias("html"), F.col(winner).alias("path")))
    return located.withColumn("text", text).drop(of_host, winner)
