"""Parse portal and search pages using a DOM tree built with the standard library HTML parser."""

import re
from datetime import date
from html.parser import HTMLParser

from tests.plain.basics import (
    current,
    field,
    first_day_of_month,
    from_json,
    group_by,
    select_columns,
    unaccented,
    parse_month,
)

MONTHS = "janeiro fevereiro marco abril maio junho julho agosto setembro outubro novembro dezembro".split()
LINK_PORTALS = ("es.gov.test", "sp.gov.test", "pe.gov.test", "foro.jus.test")
MONTH_PORTALS = ("mg.gov.test", "ro.gov.test", "contas.tc.test")


class Node:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children = []

    def find(self, tag=None):
        for child in self.children:
            if isinstance(child, Node):
                if tag in (None, child.tag):
                    yield child
                yield from child.find(tag)

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", [])]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in ("br", "input", "meta", "img"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(body):
    builder = _TreeBuilder()
    builder.feed(body or "")
    builder.close()
    return builder.open[0]


def extract_links(body):
    return [
        {
            "href": anchor.attributes.get("href"),
            "title": anchor.attributes.get("title"),
            "link_text": anchor.text().strip(),
            "is_csv": any(
                node.attributes.get("data-format") == "csv"
                for node in [anchor, *anchor.find()]
            ),
        }
        for anchor in parse_html(body).find("a")
    ]


def filter_successful_listings(pages, *portals):
    return [
        p
        for p in pages
        if p["page_kind"] == "listing"
        and p["http_status"] == 200
        and p["portal"] in portals
    ]


def extract_release_links(page):
    """Yield ``(month, release_id)`` for each release link on a listing page."""
    for link in extract_links(page["page_body"]):
        href = link["href"] or ""
        title = link["title"] or ""
        segment = None if link["href"] is None else href.split("/")[-1]
        if page["portal"] == "es.gov.test":
            if match := re.search(r"Remuneracoes-(\d\d)_(\d{4})\.csv", title):
                yield first_day_of_month(match[2], match[1]), segment
        elif page["portal"] == "sp.gov.test":
            match = re.search(
                r"remuneracao_([a-z]+)_(\d{4})\.rar", unaccented(href).lower()
            )
            if match and match[1] in MONTHS:
                yield first_day_of_month(match[2], MONTHS.index(match[1]) + 1), link[
                    "link_text"
                ]
        elif page["portal"] == "pe.gov.test":
            if title.startswith("Remuneração ativos") and link["is_csv"]:
                yield (
                    first_day_of_month(title[-4:], title[-7:-5])
                    if title[-5] == "/"
                    else None
                ), segment
        elif match := re.search(r"ANEXO-VIII_(\d{4})(\d\d)_.*\.ods", href):
            yield first_day_of_month(match[1], match[2]), segment


def select_latest_releases(page):
    count = 2 if page["portal"] == "foro.jus.test" else 1
    ranked = sorted(
        extract_release_links(page),
        key=lambda release: release[0] or date.min,
        reverse=True,
    )
    return ranked[:count] if len(ranked) >= count else []


def extract_announced_release(page):
    body, month = page["page_body"] or "", None
    if page["portal"] == "mg.gov.test":
        date_format = "%m%y"
        for fragment in re.sub("(?s)<!--.*?-->", "", body).split(
            "<strong>Período:</strong>"
        )[1:]:
            token, _, rest = fragment.lstrip().partition("/")
            if token.isalnum() and rest[:4].isdigit():
                month_name = unaccented(token).lower()
                month = (
                    first_day_of_month(rest[:4], MONTHS.index(month_name) + 1)
                    if month_name in MONTHS
                    else None
                )
                break
    elif page["portal"] == "ro.gov.test":
        date_format = "%Y-%m"
        selected = {}
        for select in parse_html(body).find("select"):
            options = [
                option
                for option in select.find("option")
                if "selected" in option.attributes
            ]
            selected.setdefault(
                select.attributes.get("id"), options[0] if options else None
            )
        if selected.get("Ano") and selected.get("MesFinal"):
            month = first_day_of_month(
                selected["Ano"].text().strip(),
                selected["MesFinal"].attributes.get("value"),
            )
    else:
        date_format = "%m/%Y"
        records = field(field(from_json(body), "result"), "records") or []
        month = max(
            filter(
                None, (parse_month(field(record, "Competencia")) for record in records)
            ),
            default=None,
        )
    return month, month and month.strftime(date_format)


def extract_release_ids(page):
    releases = (
        select_latest_releases(page)
        if page["portal"] in LINK_PORTALS
        else [extract_announced_release(page)]
    )
    return {release_id for _, release_id in releases if release_id is not None}


def extract_script_entries(body):
    rest, entry_no = body or "", 0
    while "});" in (rest := rest.partition("arquivos.push({")[2]):
        entry_body, _, rest = rest.partition("});")
        entry_no += 1
        if (entry := from_json(f"{{{entry_body}}}")) is not None:
            origin = entry.get("origem")
            month = first_day_of_month(entry.get("ano"), entry.get("mes"))
            is_candidate = origin == "Servidores_SIAPE" and month is not None
            yield {
                "entry_no": entry_no,
                "origin": origin,
                "pay_month": month,
                "is_candidate": is_candidate,
            }


def extract_search_hits(page):
    engine_no, urls = page["engine_no"], []
    if engine_no == 1:
        hit_nodes = [
            n
            for n in parse_html(page["page_body"]).find()
            if "tptxt" in (n.attributes.get("class") or "").split()
        ]
        urls = [
            cite.text().strip()
            for node in hit_nodes
            for cite in list(node.find("cite"))[:1]
        ]
    elif engine_no == 2:
        urls = [
            anchor.attributes.get("href")
            for anchor in parse_html(page["page_body"]).find("a")
            if any(anchor.find("h3"))
        ]
    elif engine_no == 3 and isinstance(results := from_json(page["page_body"]), list):
        urls = [field(result, "href") for result in results]
    for rank, url in enumerate((url for url in urls if url is not None), start=1):
        host = path = None
        if url.startswith(("http://", "https://")):
            host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition(
                "/"
            )
            host = (
                host.removeprefix("www.")
                if engine_no == 3
                else re.sub(r"(?i)^www?\d*\.", "", host)
            )
            path = slash + rest
        search_fields = select_columns(
            page, "search_id", "portal", "agency", "engine_no"
        )
        yield {
            **search_fields,
            "hit_rank": rank,
            "url": url,
            "host": host,
            "url_path": path,
        }


def searched_domains(search_pages):
    latest_searches = current(
        search_pages, ["portal", "agency", "engine_no"], ["fetched_at", "search_id"]
    )
    domains = {}
    for agency_key, pages in group_by(latest_searches, "portal", "agency").items():
        for page in sorted(pages, key=lambda page: page["engine_no"]):
            hosts = [hit["host"] for hit in extract_search_hits(page)]
            candidates = (
                hosts[:1]
                if page["engine_no"] == 3
                else [host for host in hosts if (host or "").endswith(".test")]
            )
            if candidates and candidates[0] is not None:
                domains.setdefault(agency_key, candidates[0])
    return domains


def extend_agencies(tables):
    known_agencies = group_by(tables["agencies"], "portal", "agency")
    new_agencies = [
        {
            "portal": portal,
            "agency": agency,
            "acronym": domain.replace(portal, "").split(".")[0],
            "agency_domain": domain,
        }
        for (portal, agency), domain in searched_domains(tables["search_pages"]).items()
        if (portal, agency) not in known_agencies
    ]
    return [{**row, "is_new": False} for row in tables["agencies"]] + [
        {**row, "is_new": True} for row in new_agencies
    ]
