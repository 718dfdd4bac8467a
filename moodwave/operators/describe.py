"""Templated text descriptions of a mood profile, built as column expressions.

The wording lives in a phrase table that callers may replace; the rules that
pick each part (cut points, defaults, omissions) are fixed here.  Parts are
joined by ", " and empty parts are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodwave.schemas import MOODS

# Pitch-class names for the key feature (0 = C).
KEY_NAMES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]
SEASONS = ["winter", "spring", "summer", "autumn"]

DEFAULT_PHRASES = {
    "mood": {"euphoric": "bright celebratory pop", "melancholic": "wistful slow-burning ballad",
             "aggressive": "driving hard-edged anthem", "peaceful": "calm airy soundscape",
             "groovy": "laid-back rhythmic groove"},
    "season": {"winter": "with a cold-weather hush", "spring": "with a fresh springtime lift",
               "summer": "with sun-warmed energy", "autumn": "with an amber autumn glow"},
    "tempo": ["slow tempo", "mid-tempo", "upbeat tempo", "fast tempo"],
    "energy": ["very low energy", "gentle energy", "lively energy", "high energy"],
    "valence": ["dark tone", "bittersweet tone", "warm tone", "joyful tone"],
    "dance": ["not built for dancing", "lightly danceable", "danceable", "made for the dance floor"],
    "acoustic": ["mostly acoustic", "electronic production", "blended acoustic and electronic sound"],
    "centroid": ["mellow timbre", "balanced timbre", "bright timbre"],
    "loudness": ["loud mix", "moderately loud mix", "quiet mix"],
    "hint": "with a touch of {mood}",
    "region": {"north_america": "for North American listeners", "latin_america": "for Latin American listeners",
               "europe": "for European listeners", "global": "for a global audience"},
    "emotion": "news mood leaning {emotion}",
    "second_emotion": "with undertones of {emotion}",
    "anxiety": "anxious undercurrent", "tension": "tense edge", "positivity": "hopeful lift",
}

# Energy and valence assumed when a profile lacks them, by mood.
MOOD_DEFAULTS = {"euphoric": (0.78, 0.80), "melancholic": (0.32, 0.22), "aggressive": (0.82, 0.22),
                 "peaceful": (0.22, 0.75), "groovy": (0.68, 0.65)}


def _bucket(x: Column, cuts, labels) -> Column:
    """labels[i] for the first cut with x < cut (strict), else the last label."""
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(x < cut, F.lit(label)) if expr is None else expr.when(x < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[len(cuts)]))


def _lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]), key)


def season_of(date: Column) -> Column:
    """Season name of a date: December to February is winter."""
    idx = F.floor((F.month(date) % 12) / 3).cast("int")
    return F.element_at(F.array(*map(F.lit, SEASONS)), idx + 1)


def other_mood_hint(blend: Column, mood: Column, phrases: dict, min_p: float = 0.15) -> Column:
    """Phrase naming the likeliest other mood of the blend with p >= min_p."""
    others = F.map_filter(blend, lambda k, v: (k != mood) & (v >= min_p))
    best = F.aggregate(F.map_entries(others), F.lit(None).cast("struct<key:string,value:double>"),
                       lambda acc, e: F.when(acc.isNull() | (e["value"] > acc["value"]), e).otherwise(acc))
    text = phrases["hint"].split("{mood}")
    return F.when(best.isNotNull(), F.concat(F.lit(text[0]), best["key"], F.lit(text[1])))


def profile_parts(mood: Column, date: Column, profile: dict[str, Column], phrases: dict = DEFAULT_PHRASES) -> list:
    """The ordered description parts before the mood hint."""
    tempo = F.coalesce(profile.get("tempo"), F.lit(120.0))
    energy = F.coalesce(profile.get("energy"), _lookup({m: e for m, (e, _) in MOOD_DEFAULTS.items()}, mood), F.lit(0.5))
    valence = F.coalesce(profile.get("valence"), _lookup({m: v for m, (_, v) in MOOD_DEFAULTS.items()}, mood),
                         F.lit(0.5))
    dance = F.coalesce(profile.get("danceability"), F.lit(0.5))
    acoustic = F.coalesce(profile.get("acousticness"), F.lit(0.3))
    season = season_of(date)
    parts = [
        _lookup(phrases["mood"], mood),
        season, _lookup(phrases["season"], season),
        F.concat(_bucket(tempo, [90, 115, 140], phrases["tempo"]), F.lit(" around "),
                 F.bround(tempo, 0).cast("bigint").cast("string"), F.lit(" BPM")),
        _bucket(energy, [0.3, 0.5, 0.7], phrases["energy"]),
        _bucket(valence, [0.25, 0.45, 0.6], phrases["valence"]),
    ]
    key, mode = profile.get("key"), profile.get("mode")
    if key is not None and mode is not None:
        name = F.element_at(F.array(*map(F.lit, KEY_NAMES)), (F.pmod(F.bround(key, 0).cast("int"), F.lit(12)) + 1))
        parts.append(F.when(key.isNotNull() & mode.isNotNull(), F.concat(
            name, F.when(F.bround(mode, 0) == 1, F.lit(" major")).otherwise(F.lit(" minor")))))
    parts.append(_bucket(dance, [0.3, 0.55, 0.75], phrases["dance"]))
    parts.append(F.when(acoustic > 0.6, phrases["acoustic"][0]).when(acoustic < 0.2, phrases["acoustic"][1])
                 .otherwise(phrases["acoustic"][2]))
    if profile.get("spectral_centroid") is not None:
        c = profile["spectral_centroid"]
        parts.append(F.when(c.isNotNull(), _bucket(c, [2000, 3500], phrases["centroid"])))
    if profile.get("loudness") is not None:
        lo = profile["loudness"]
        parts.append(F.when(lo > -5, phrases["loudness"][0]).when(lo > -10, phrases["loudness"][1])
                     .when(lo.isNotNull(), phrases["loudness"][2]))
    return parts


def describe(mood: Column, date: Column, blend: Column, profile: dict[str, Column],
             phrases: dict = DEFAULT_PHRASES, context: list | None = None) -> Column:
    """The full description: profile parts, optional context parts, mood hint."""
    parts = profile_parts(mood, date, profile, phrases) + list(context or [])
    parts.append(other_mood_hint(blend, mood, phrases))
    joined = F.concat_ws(", ", *[F.when(p != "", p) for p in parts])
    return F.when(mood.isNotNull(), joined)


def context_parts(region: Column, emotions: dict[str, Column], phrases: dict = DEFAULT_PHRASES) -> list:
    """Region phrase, top emotion, second emotion above 0.15 and index flags.

    Without any known emotion the text names none.
    """
    names = [e for e in emotions if e not in ("anxiety_index", "tension_index", "positivity_index")]
    ranked = F.array_sort(F.array(*[F.struct((-F.coalesce(emotions[e], F.lit(0.0))).alias("neg"),
                                             F.lit(i).alias("i"), F.lit(e).alias("name"),
                                             F.coalesce(emotions[e], F.lit(0.0)).alias("v"))
                                    for i, e in enumerate(names)]))
    first, second = F.get(ranked, 0), F.get(ranked, 1)
    emo = phrases["emotion"].split("{emotion}")
    sec = phrases["second_emotion"].split("{emotion}")
    parts = [_lookup(phrases["region"], region),
             F.when(F.coalesce(*[emotions[e] for e in names]).isNotNull(), F.concat(F.lit(emo[0]), first["name"], F.lit(emo[1]))),
             F.when(second["v"] > 0.15, F.concat(F.lit(sec[0]), second["name"], F.lit(sec[1])))]
    if "anxiety_index" in emotions:
        parts.append(F.when(emotions["anxiety_index"] > 0.6, phrases["anxiety"]))
    if "tension_index" in emotions:
        parts.append(F.when(emotions["tension_index"] > 0.6, phrases["tension"]))
    if "positivity_index" in emotions:
        parts.append(F.when(emotions["positivity_index"] > 0.7, phrases["positivity"]))
    return parts


def blend_map(blend_json: Column, mood: Column) -> Column:
    """The blend as a map; undecodable or missing JSON becomes {mood: 1.0}."""
    parsed = F.from_json(blend_json, "map<string,double>")
    return F.coalesce(parsed, F.create_map(mood, F.lit(1.0)))


__all__ = ["DEFAULT_PHRASES", "MOODS", "describe", "context_parts", "blend_map", "season_of"]
