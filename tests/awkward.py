"""Generates synthetic tables that satisfy the input contracts but stress skew and edge cases.

One visit holds over a third of the events, one layout a third of the sections and one page a third
of the elements. Times and positions come from coarse grids, so ties and boundary values are common.
"""

from random import Random

from pagetrail.page import CLICK_ACTIONS, SCRIPT_CLASSES
from tests.building import make_event

_NUM_LAYOUTS = 8
_NUM_PAGES = 6
_IDS = [
    "home",
    "contact",
    "about",
    "about-team",
    "a",
    "b",
    "a>b",
    ".*",
    "é",
    "😀",
    "",
    None,
]
_ACTIONS = ["scroll"] * 14 + [
    *CLICK_ACTIONS,
    "service_open",
    "portfolio_open",
    "Scroll",
    "",
]
_POSITIONS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    0.5,
    500.5,
    2048.0,
    4e9,
]
_TARGETS = [None, -1, 0, 0, 1, 1, 2, 3, 10, 2**31 - 1, -(2**31)]
_GAPS = [0, 0, 0, 1e-6, 1, 1, 1, 2, 2, 30, 300]
_PAUSES = [1800, 1800.000001, 86_400]
_DELAYS = [0] * 12 + [1, 30, 599, 600, -600, -300, 600.000001, -601, 200_000]
_TYPOS = ["img-cart", "Img-card", "imgcard", "navigatión"]
_CLASSES = [*SCRIPT_CLASSES, "facts", "frame", "li", *_TYPOS]
_TAGS = ["div", "section", "ul", "li", "li", "a", "a", "header", "nav"]


def generate_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    widths = [0, 730, 731, 1070, 1071]
    return {
        "interactions": _log(rng),
        "saved_state": _generate_saved_state(rng),
        "layouts": [
            (n, n if n != 2 else None, rng.choice(widths)) for n in range(_NUM_LAYOUTS)
        ],
        "sections": _generate_sections(rng),
        "links": _generate_links(rng),
        "page_elements": [
            row
            for page_id in range(_NUM_PAGES)
            for row in _generate_elements(rng, page_id)
        ],
        "reveal_rules": _generate_rules(rng),
    }


def _log(rng: Random) -> list[dict]:
    visits = [(1, 1, 700)]
    visits += [
        (rng.randrange(1, 12), n, rng.choice([1, 2, 9, 40, 70])) for n in range(2, 40)
    ]
    visits += [(-5, 1, 30), (2**62, 1, 30)]
    event_ids = iter(rng.sample(range(100_000), 10_000))
    rows = []
    for visitor_id, visit_id, num_events in visits:
        second = rng.choice([0, 0, 1800, 3590, 3600, 32_390, 600_000])
        layout_id = 1
        for _ in range(num_events):
            second += rng.choice(_PAUSES if rng.random() < 0.02 else _GAPS)
            if rng.random() < 0.12:
                layout_id = rng.choice([None, 99, 1, 1, 1, *range(_NUM_LAYOUTS)])
            grid_position = rng.randrange(-2, 45) * 50.0
            row = make_event(
                next(event_ids),
                rng.choice(_ACTIONS),
                second,
                rng.choice(_DELAYS),
                visitor_id=visitor_id,
                visit_id=visit_id,
                layout_id=layout_id,
                target=rng.choice(_TARGETS),
                scroll_y=(
                    grid_position if rng.random() < 0.85 else rng.choice(_POSITIONS)
                ),
                viewport_w=rng.choice([None, -1, 0, 730, 731, 1070, 1071]),
            )
            rows += [row] * rng.choice([1] * 10 + [2, 3])
    rows += [next(row for row in rows if row["action"] == "theme_toggle")] * 120
    rng.shuffle(rows)
    return rows


def _generate_saved_state(rng: Random) -> list[tuple]:
    choices_by_key = {
        "saved-theme": ["dark", "dark", "light", "Dark", "", None],
        "saved-icon": ["sun", "sun", "moon", " sun", "", None],
        "Saved-Theme": ["dark"],
    }
    return [
        (visitor_id, key, rng.choice(choices))
        for visitor_id in range(30)
        for key, choices in choices_by_key.items()
        if rng.random() < 0.8
    ]


def _generate_sections(rng: Random) -> list[tuple]:
    rows = [(3, 50, "endless", 1000.0, 1e15), (1, 0, "home", 0.0, 300.0)]
    for layout_id in range(1, _NUM_LAYOUTS):
        sampled_ords = rng.sample([0, 1, 2, 3, 15, 16, 17, 18], rng.randrange(2, 8))
        for section_ord in range(1, 25) if layout_id == 1 else sampled_ords:
            top = rng.randrange(-2, 40) * 50.0
            height = rng.choice([0.0, 50.0, 100.0, 100.5, 200.0, 400.0])
            rows.append((layout_id, section_ord, rng.choice(_IDS), top, height))
    return rows


def _generate_links(rng: Random) -> list[tuple]:
    hrefs = [
        None,
        "",
        "#",
        "#ABOUT",
        "/x#a#b",
        "x\n#b",
        *(f"#{name}" for name in _IDS if name),
    ]
    return [
        (layout_id, link_ord, rng.choice(hrefs))
        for layout_id in range(_NUM_LAYOUTS - 1)
        for link_ord in [0, 1, 2, 3, 10, 31, 32, 33, 40, 41, 42, 2**31 - 1]
        if rng.random() < 0.8
    ]


def _generate_elements(rng: Random, page_id: int) -> list[dict]:
    rows, open_elements = [], []
    for elem_ord in range(500 if page_id == 1 else rng.choice([1, 12, 150, 250])):
        while open_elements and rng.random() < 0.48:
            open_elements.pop()
        attrs = {
            name: rng.choice(choices)
            for name, choices in {
                "id": _IDS[:-1],
                "href": ["#", "#a", "#about", "#é", "a"],
            }.items()
            if rng.random() < 0.3
        }
        row = {
            "page_id": page_id,
            "elem_ord": elem_ord,
            "tag": rng.choice(_TAGS),
            "classes": rng.sample([*_CLASSES, None], rng.choice([0, 1, 2, 4])),
            "attrs": attrs,
        }
        rows.append(row)
        open_elements.append(row)
        for element in open_elements:
            element["end_ord"] = elem_ord
    return rows


def _generate_rules(rng: Random) -> list[dict]:
    steps = [{"tag": tag} for tag in _TAGS] + [
        {"class_name": name} for name in _CLASSES[-8:]
    ]
    steps += [
        {},
        {"tag": "li", "class_name": "frame"},
        {"attr_name": "href", "attr_text": "a"},
    ]
    paths = [[], [[]], [[{"tag": "li"}, {"tag": "li"}]], [[{}, {}, {}, {"tag": "a"}]]]
    paths += [
        [rng.choices(steps, k=rng.randint(1, 3)) for _ in range(3)] for _ in range(8)
    ]
    return [
        {
            "rule_id": index * 3,
            "paths": alternatives,
            "delay_ms": rng.choice([None, 0, 500]),
            "interval_ms": rng.choice([None, 0, 200, -10]),
            "duration_ms": rng.choice([None, 0, 2100]),
            "origin": rng.choice([None, "left", "top"]),
            "distance": rng.choice([None, ""]),
            "resets": rng.choice([None, False]),
        }
        for index, alternatives in enumerate(paths)
    ]
