"""Page text in languages without known stop words."""

from demandseries.llm.html_text import main_text


def test_unmarked_page_in_another_language():
    first = "Vanha talo seisoi joen rannalla, ja sen puutarhassa kasvoi omenapuita, joita kukaan ei enää hoitanut."
    last = "Syksyllä lapset keräsivät omenat koreihin ja veivät ne torille, missä niistä maksettiin hyvä hinta."
    links = "".join(f'<a href="/{i}">Toinen kirjoitus numero {i}</a> ' for i in range(5))
    page = (f"<body><nav>Etusivu</nav><div><h1>Talo</h1><p>{first}</p><p>Lyhyt.</p><p>{last}</p></div>"
            f"<div>{links}</div></body>")
    assert main_text(page) == f"Talo\n{first}\nLyhyt.\n{last}"


def test_articles_keep_their_text():
    long = "The old house stood at the river, and in its garden there were apple trees that nobody had looked after for years."
    page = "<body><nav><a href='/'>Home</a></nav>{}<footer>Imprint</footer></body>"
    assert main_text(page.format(f"<svg/><article><p>{long}</p></article>")) == long
    assert main_text(page.format(f'<article class="post has-comments"><p>{long}</p></article>')) == long
    assert main_text(page.format(f'<article><p class="social history">{long}</p><div class="social">Share</div></article>')) == long
    linked = f'<a href="/report">{long}</a> Read it.'
    assert main_text(page.format(f"<article><p>{long}</p><p>{linked}</p></article>")) == f"{long}\n{long} Read it."
    comments = f'<section class="comments"><p>{long}</p></section>'
    assert main_text(page.format(f"<article><p>{long}</p>{comments}</article>{comments}")) == long
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_a_very_long_page_keeps_all_its_blocks():
    long = "The old house stood at the river, and in its garden there were apple trees that nobody had looked after for years."
    assert main_text("<article>" + f"<p>{long}</p>" * 20_000 + "</article>").count("\n") == 19_999
