"""Labelled example pages, made up to train main-text extraction.

``data-main`` marks an element whose text is the page's main text, and
``data-aside`` a part inside it that is not. The attributes are labels only;
the model never sees them.
"""

PAGES = (
    # A news article with a menu, an advert and a footer.
    """<html><head><title>t</title></head><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>
    <div class="ad">Buy now</div><article data-main><h1>Title</h1><p>One.</p><p>Two.</p><ul><li>a</li><li>b</li></ul></article>
    <footer>Copyright</footer></body></html>""",
    # The same without a closing part, with an advert in the middle of the text.
    """<body><nav><a>Home</a></nav><article data-main><h1>Title</h1><p>One.</p><div class="ad" data-aside>Buy</div><p>Two.</p>
    <blockquote><p>Said.</p></blockquote></article><footer><p>About us</p></footer></body>""",
    # A page header and sidebar around a main element; reader comments below the text.
    """<body><header><h1>Site</h1><p>Slogan</p><nav><ul><li>Menu</li></ul></nav></header><main data-main><h1>Title</h1><h2>Part</h2><p>One.</p>
    <table><tr><td>1</td><td>2</td></tr></table><section class="comments" data-aside><h2>Comments</h2><div class="comment"><p>Nice!</p></div></section></main>
    <aside><h2>Popular</h2><ul><li>x</li></ul></aside><footer>Imprint</footer></body>""",
    # An article that has its own header, figure, comments and sharing links.
    """<body><div class="cookie notice"><p>We use cookies</p></div><article data-main><header><h1>Title</h1><p>By A</p></header><p>One.</p>
    <figure><figcaption>Seen</figcaption></figure><section><h2>More</h2><p>Two.</p></section><aside data-aside><p>Related</p></aside>
    <form data-aside><p>Subscribe</p></form><div id="comments" data-aside><h3>Replies</h3><ol><li>First</li></ol></div><footer data-aside><p>Tags</p></footer></article></body>""",
    # A blog in plain divs.
    """<body><div id="header"><div class="logo">Blog</div><div class="menu"><ul><li>Home</li></ul></div></div><div id="wrapper"><div class="sidebar"><h3>Archive</h3><ul><li>May</li></ul></div>
    <div class="post content" data-main><h1>Title</h1><p>One.</p><p>Two.</p><pre>code</pre><div><p>Three.</p></div></div>
    <div class="comments"><div class="comment"><p>Me too</p></div></div></div><div id="footer"><p>Contact</p></div></body>""",
    # Notices, a banner and a search form around the text.
    """<body><div class="banner"><p>Sale</p></div><div class="alert"><p>Maintenance tonight</p></div><form><label>Search</label><p>Find</p></form>
    <div class="container"><div class="article body" data-main><h2>Title</h2><p>One.</p><dl><dt>A</dt><dd>B</dd></dl></div>
    <div class="related"><ul><li>Read on</li></ul></div><div class="share social"><p>Share</p></div></div><footer><div><p>Terms</p></div></footer></body>""",
    # A bare page of text.
    """<body data-main><h1>Title</h1><p>One.</p><p>Two.</p><div>Three.</div></body>""",
    # A main element with a section of adverts and a sidebar in it.
    """<body><header><p>Site</p></header><nav><p>Path</p></nav><main data-main><article><h1>Title</h1><div><p>One.</p></div><div class="sponsored advert" data-aside><p>Offer</p></div>
    <p>Two.</p></article><aside class="sidebar" data-aside><div><p>Latest</p></div></aside><section class="newsletter" data-aside><form><p>Mail</p></form></section></main><footer><ul><li>Jobs</li></ul></footer></body>""",
    # Paragraphs without any frame, and with a menu only.
    """<p data-main>One.</p><p data-main>Two.</p>""",
    """<nav><p>Menu</p></nav><h1 data-main>Title</h1><p data-main>One.</p><div data-main>Two.</div><footer>End</footer>""",
    # Comments written as articles of their own.
    """<body><nav>Menu</nav><main data-main><h1>Title</h1><p>One.</p><section id="comments" data-aside><article class="comment"><p>First!</p></article>
    <article class="comment reply"><header>A</header><p>Second</p></article></section></main><aside><p>Side</p></aside></body>""",
    # Divs with compound class names.
    """<body><div class="page"><div class="site-header"><p>Logo</p></div><div class="entry-content" data-main><p>One.</p><p>Two.</p></div>
    <div class="reader-comments"><p>Hi</p></div><div class="widget promo"><p>Deal</p></div><div class="site-footer">End</div></div></body>""",
    # An article followed by comments and adverts beside it.
    """<body><header>Site</header><article data-main><h2>Title</h2><p>One.</p><div class="promo" data-aside>Deal</div><div class="newsletter-signup" data-aside><form><p>Mail</p></form></div></article>
    <section class="reader-comments"><h3>Comments</h3><p>Hm</p></section><div class="ads"><p>Buy</p></div><div class="popup modal"><p>Stay!</p></div></body>""",
    # Short articles in which adverts, forms and comments outnumber the paragraphs.
    """<article data-main><p>One.</p><div class="ad" data-aside>Buy</div><div class="comments" data-aside><p>Hi</p><p>Ho</p></div></article>""",
    """<article data-main><h1>Title</h1><p>One.</p><div class="advert" data-aside>Buy</div><p>Two.</p><form data-aside><p>Mail</p></form>
    <section class="comments" data-aside><p>Hi</p></section><div class="related" data-aside><ul><li>More</li></ul></div><div class="share" data-aside>Share</div></article>""",
    """<body><nav>Menu</nav><main data-main><p>One.</p><aside data-aside>Side</aside><nav data-aside>Pages</nav><div class="notice" data-aside>Note</div>
    <section id="comments" data-aside><p>Hm</p></section></main><footer>End</footer></body>""",
    """<body><div class="sidebar"><p>Links</p></div><div class="post" data-main><p>One.</p><div class="ads" data-aside><p>Buy</p></div>
    <div class="comment-list" data-aside><p>Yes</p></div><div class="author-box" data-aside><p>A writes</p></div></div></body>""",
    # Articles whose text stands in sections within sections.
    """<body><header><p>Site</p></header><main data-main><article><h1>Title</h1><section><h2>A</h2><section><h3>B</h3><section><p>One.</p><p>Two.</p></section>
    <p>Three.</p></section></section></article></main><footer><p>End</p></footer></body>""",
    """<main data-main><article><section><section><section><p>One.</p></section></section></section></article></main>""",
    """<body><article data-main><section><div><section><p>One.</p><ul><li>a</li></ul></section></div></section><section class="responses" data-aside><p>Hi</p></section></article></body>""",
    # Menus and paths within an article, and reader comments under other names.
    """<body><article data-main><ul class="menu" data-aside><li>Home</li><li>News</li></ul><h1>Title</h1><p>One.</p><ul><li>a</li><li>b</li></ul>
    <div id="disqus_thread" data-aside><p>First</p><div><p>Hm</p></div></div></article></body>""",
    """<body><main data-main><div class="breadcrumbs" data-aside><p>Home</p></div><ol class="breadcrumb" data-aside><li>Home</li></ol><h1>Title</h1><p>One.</p><ol><li>a</li></ol>
    <div class="responses" data-aside><h3>Responses</h3><div class="response"><p>No</p></div></div></main></body>""",
    """<body><div class="content" data-main><nav class="menu" data-aside><ul class="menu"><li>x</li></ul></nav><p>One.</p><div class="discussion" data-aside><p>Yes</p></div>
    <ul class="replies" data-aside><li>Me</li></ul></div><div id="disqus_thread"><p>Last</p></div></body>""",
)
