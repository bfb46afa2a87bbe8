"""Reference implementation of source file discovery, using the standard library's parsers."""

from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin


@dataclass
class Anchor:
    href: str | None
    classes: list[str]
    text: str = ""


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.is_open = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            attributes = {name: value or "" for name, value in attrs}
            self.found.append(
                Anchor(attributes.get("href"), attributes.get("class", "").split())
            )
            self.is_open = True

    def handle_endtag(self, tag):
        self.is_open &= tag != "a"

    def handle_data(self, data):
        if self.is_open and not self.cdata_elem:
            self.found[-1].text += data


def parse_anchors(html: str) -> list[Anchor]:
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.found


def find_publication_link(html: str) -> Anchor | None:
    slug = "patients-registered-at-a-gp-practice"
    return next((a for a in parse_anchors(html) if slug in (a.href or "")), None)


def find_file_link(html: str) -> Anchor | None:
    box_links = (a for a in parse_anchors(html) if "nhsd-a-box-link" in a.classes)
    return next((a for a in box_links if "Mapping" in a.text), None)


def target(base_url: str, link: Anchor | None) -> str | None:
    return urljoin(base_url, link.href) if link and link.href else None


class LatestResponses(dict):
    """The latest fetch attempt for each URL, omitting URLs whose latest attempt failed."""

    def __init__(self, attempts: list[dict], id_column: str, content: str):
        latest_by_url = {
            row["url"]: row for row in sorted(attempts, key=lambda row: row[id_column])
        }
        for url, row in latest_by_url.items():
            if (
                row[content] is not None
                and row["status"] is not None
                and row["status"] < 400
            ):
                self[url] = row

    def fetch(self, url: str | None) -> dict | None:
        return None if url is None else self.get(url.partition("#")[0])


def resolve_manifest(publisher: dict, pages: LatestResponses) -> tuple:
    """Return ``(status, publication_url, file_url, file_name)`` for a publisher."""
    if not (index_page := pages.fetch(publisher["index_url"])):
        return "no_index", None, None, None
    if not (
        publication_url := target(
            publisher["index_url"], find_publication_link(index_page["html"])
        )
    ):
        return "no_publication_link", None, None, None
    if not (publication_page := pages.fetch(publication_url)):
        return "no_publication", publication_url, None, None
    if not (
        file_url := target(publication_url, find_file_link(publication_page["html"]))
    ):
        return "no_file_link", publication_url, None, None
    return "ok", publication_url, file_url, file_url.split("/")[-1]


def get_fetched_sources(tables) -> dict[int, list[tuple]]:
    """Return ``(role, member_name, download)`` tuples for each publisher with all three sources."""
    pages = LatestResponses(tables.rows("crawl_pages"), "page_id", "html")
    downloads = LatestResponses(tables.rows("downloads"), "download_id", "body")
    sources_by_publisher = {}
    for publisher in tables.rows("publishers"):
        *_, url, name = resolve_manifest(publisher, pages)
        members = [
            ("mapping", name, downloads.fetch(url)),
            ("workbook", "ePCN.zip", downloads.fetch(publisher["workbook_url"])),
            ("shapes", "pcn_map.json", downloads.fetch(publisher["shapes_url"])),
        ]
        if all(download for *_, download in members):
            sources_by_publisher[publisher["publisher_id"]] = members
    return sources_by_publisher
