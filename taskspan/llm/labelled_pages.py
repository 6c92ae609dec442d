"""Small labelled pages, made up to train the extraction of main text.

``data-main`` marks elements that hold main text and ``data-rest`` elements
inside them that don't.  The marks are labels only; features never see them.
"""

PROSE = (
    "The harbour was quiet when the first boats came in, and the crews unloaded their catch before sunrise.",
    "Nobody expected the council to agree so quickly. The plan had been open for years, and its costs had doubled twice.",
    "Rain.",
    "In spring the river floods the lower meadows, which is why the old houses stand on the hill and the barns do not.",
    "Die Brücke wurde im Herbst eröffnet, und seitdem fahren täglich zwanzig Züge über den Fluss.",
    "Le marché se tient chaque samedi, sur la place, devant la mairie.",
    "Los vecinos abrieron la escuela de nuevo, con maestros jóvenes y libros prestados.",
    "\"We had no choice,\" she said, \"and we would do it again.\"",
)
LINKS = ("Home", "News", "Sport", "About us", "Contact", "Kontakt", "Accueil", "More stories", "Privacy", "Terms")


def _menu(first: int, tag: str = "ul") -> str:
    item = "li" if tag == "ul" else "span"
    return f"<{tag}>" + "".join(f'<{item}><a href="/{at}">{LINKS[(first + at) % len(LINKS)]}</a></{item}>' for at in range(5)) + f"</{tag}>"


def _article(first: int, paragraphs: int = 4) -> str:
    texts = [PROSE[(first + at) % len(PROSE)] for at in range(paragraphs)]
    return f"<h1>{texts[0][:60]}</h1>" + "".join(f"<p>{text}</p>" for text in texts)


def pages() -> list[str]:
    """Pages of several layouts: semantic elements, plain divisions, and pages with comments, forms and notices."""
    made = []
    for at in range(8):
        text, advert, other = _article(at), PROSE[(at + 3) % len(PROSE)], PROSE[(at + 5) % len(PROSE)]
        made += [
            f"<html><head><title>{other}</title></head><body><nav>{_menu(at)}</nav><div class='ad'>{advert}</div>"
            f"<article data-main>{text}<blockquote>{other}</blockquote></article><footer>&copy; example.org &middot; {advert}</footer></body></html>",
            f"<body><header class='site-header'><h2>{LINKS[at]}</h2>{_menu(at + 1)}</header><main data-main>{text}<ul><li>{other}</li><li>{advert}</li></ul></main>"
            f"<aside class='sidebar'><h3>{LINKS[7]}</h3><p>{other}</p>{_menu(at + 2)}</aside><footer><p>{other}</p></footer></body>",
            f"<body><div id='menu' class='nav'>{_menu(at, 'div')}</div><div class='cookie notice banner'><p>{other}</p><button>OK</button></div>"
            f"<div id='content' class='post entry'><div class='body' data-main>{text}</div><div id='comments' class='comments'><h3>Comments</h3>"
            f"<div class='comment'><p>{advert}</p></div><div class='comment'><p>{other}</p></div></div></div><div class='footer'>{other}</div></body>",
            f"<body><header>{_menu(at + 4)}</header><div class='article story' data-main>{text}<table><tr><td>{other}</td></tr></table>"
            f"<div class='advert promo' data-rest><p>{advert}</p></div><p>{other}</p></div><form action='/subscribe'><p>{other}</p><label>Mail</label></form>"
            f"<section class='comments'><h2>Comments</h2><p>{advert}</p></section></body>",
            f"<body><p data-main>{other}</p><p data-main>{advert}</p><div class='related'>{_menu(at)}</div></body>",
            f"<body><nav>{_menu(at)}</nav><article data-main><header><h1>{other}</h1></header><section><h2>{advert[:30]}</h2><p>{other}</p></section>"
            f"<aside class='ad' data-rest>{advert}</aside><section><p>{advert}</p><pre>{other}</pre></section></article><section id='reader-comments'>"
            f"<article class='comment'><p>{other}</p></article></section><footer>{_menu(at)}</footer></body>",
        ]
    return made
