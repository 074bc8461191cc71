"""User behaviour reports: sessions, page navigation, conversion, and shared devices.

These reports order each user's events by time, so they exclude events with a null user or an out-of-range
timestamp, and deduplicate events. Timestamp ties are broken by event id.
A session is a user's events with no inactivity gap over thirty minutes; a visit is the same for page views.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import conversion, journeys, networks, page_sets, sessions
from footfall.operators.records import decode
from footfall.plans.sql_parts import (
    TIMESTAMP_IN_RANGE,
    TIMELINE,
    WITH_PROFILES,
    WITH_VIEWS,
    epoch_ms_to_date,
    floor_to_window,
    field_values,
)
from footfall.sources.dataset import Dataset

_WITH_SITE_SESSIONS = f"""WITH numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY company, "user" ORDER BY "timestamp") AS session
    FROM (
        SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY company, "user" ORDER BY "timestamp") AS pause
        FROM {TIMELINE} WHERE company IS NOT NULL))"""


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events with a thirty-minute inactivity timeout.

    A session can span midnight and multiple companies; it is attributed to the company of its first
    event. ``pages`` counts distinct pages.
    """
    return sessions.user_sessions(Dataset(spark, folder).site_events())


USER_SESSIONS_SQL = f"""
SELECT "user", min("timestamp") AS start_ms, max("timestamp") AS end_ms, count(*) AS events,
       count(*) FILTER (action = 'click') AS clicks, count(DISTINCT page) AS pages,
       first(company ORDER BY "timestamp", event_id) AS company
FROM (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY "user" ORDER BY "timestamp") AS session
    FROM (
        SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS pause
        FROM {TIMELINE}))
GROUP BY "user", session"""


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent sessions per company and hour, for capacity planning.

    Sessions use a thirty-minute inactivity timeout per user and site, and are active from their first
    event to their last. Hours with no active session are omitted.
    """
    return sessions.concurrent_sessions(Dataset(spark, folder).site_events())


CONCURRENT_SESSIONS_SQL = f"""{_WITH_SITE_SESSIONS},
spans AS (SELECT company, min("timestamp") AS start_ms, max("timestamp") AS end_ms FROM numbered
          GROUP BY company, "user", session),
parts AS (SELECT *, unnest(generate_series({floor_to_window("start_ms", 3_600_000)}, end_ms, 3600000)) AS hour_ms FROM spans),
moments AS (
    SELECT company, hour_ms, at_ms, count(*) AS sessions, count(*) FILTER (at_ms BETWEEN start_ms AND end_ms) AS open
    FROM (SELECT DISTINCT company, hour_ms, greatest(start_ms, hour_ms) AS at_ms FROM parts)
    JOIN parts USING (company, hour_ms) GROUP BY ALL)
SELECT company, hour_ms, sessions, max(open) AS peak_sessions, first(at_ms ORDER BY open DESC, at_ms) AS peak_ms
FROM moments GROUP BY ALL"""


def rapid_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of three or more clicks by a user on one page, each within a second of the previous one.

    Bursts suggest frustration or a broken control. Other events between the clicks do not end a burst.
    """
    return sessions.click_bursts(Dataset(spark, folder).site_events())


CLICK_BURSTS_SQL = f"""
SELECT "user", page, min("timestamp") AS start_ms, max("timestamp") AS end_ms, count(*) AS clicks
FROM (
    SELECT *, count(*) FILTER (pause > 1000) OVER (PARTITION BY "user", page ORDER BY "timestamp") AS run
    FROM (
        SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY "user", page ORDER BY "timestamp") AS pause
        FROM {TIMELINE} WHERE action = 'click' AND page IS NOT NULL))
GROUP BY "user", page, run HAVING clicks >= 3"""


def entry_exit_bounce_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries, exits and bounces for each page.

    A bounce is a visit with a single view. ``bounce_rate`` is null for a page with no entries.
    """
    return journeys.entry_exit_pages(Dataset(spark, folder).site_events())


ENTRY_EXIT_PAGES_SQL = f"""{WITH_VIEWS}
SELECT page, count(*) AS views, count(*) FILTER (opens) AS entries, count(*) FILTER (dwell IS NULL) AS exits,
       count(*) FILTER (opens AND dwell IS NULL) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM views GROUP BY page"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities.

    A transition is two consecutive views within a visit, excluding reloads. Each page's outgoing
    probabilities sum to 1.
    """
    return journeys.page_transitions(Dataset(spark, folder).site_events())


PAGE_TRANSITIONS_SQL = f"""{WITH_VIEWS}
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT "user") AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves GROUP BY from_page, to_page"""


def top_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent three-page paths.

    Reloads are collapsed first, and paths may overlap. ``visits`` counts the distinct visits that contain
    the path.
    """
    return journeys.top_paths(Dataset(spark, folder).site_events())


TOP_PATHS_SQL = f"""{WITH_VIEWS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, page_1, page_2, page_3))::INT AS position, page_1, page_2, page_3,
       count(*) AS occurrences, count(DISTINCT ("user", visit)) AS visits
FROM (
    SELECT "user", visit, page AS page_1, lead(page) OVER w AS page_2, lead(page, 2) OVER w AS page_3
    FROM views WHERE page IS DISTINCT FROM page_before
    WINDOW w AS (PARTITION BY "user", visit ORDER BY "timestamp", event_id))
WHERE page_3 IS NOT NULL GROUP BY page_1, page_2, page_3 QUALIFY position <= 100"""


def page_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dwell time statistics for each page.

    Dwell time is the time until the visit's next view, so the last view of a visit has none. The median and
    the 90th percentile are exact, with no interpolation.
    """
    return journeys.dwell_times(Dataset(spark, folder).site_events())


DWELL_TIMES_SQL = f"""{WITH_VIEWS}
SELECT page, count(*) AS dwells, avg(dwell) AS mean_ms, list(dwell ORDER BY dwell)[(count(*) + 1) // 2] AS median_ms,
       list(dwell ORDER BY dwell)[(9 * count(*) + 9) // 10] AS p90_ms
FROM views WHERE dwell IS NOT NULL GROUP BY page"""


def frequent_page_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two or three pages, with a minimum support of 0.5% of visits.

    Order and duplicates within a visit are ignored, and an itemset must occur in at least two visits. Its pages
    are listed in sorted order; ``page_3`` is null for a pair.
    """
    return page_sets.frequent_page_sets(Dataset(spark, folder).site_events())


FREQUENT_PAGE_SETS_SQL = f"""{WITH_VIEWS},
seen AS (SELECT DISTINCT "user", visit, page FROM views),
pairs AS (SELECT "user", visit, a.page AS page_1, b.page AS page_2 FROM seen a JOIN seen b USING ("user", visit)
          WHERE a.page < b.page),
sets AS (
    SELECT page_1, page_2, NULL::TEXT AS page_3 FROM pairs
    UNION ALL SELECT page_1, page_2, page FROM pairs JOIN seen USING ("user", visit) WHERE page_2 < page)
SELECT page_1, page_2, page_3, count(*) AS visits, visits / total AS support
FROM sets, (SELECT count(*) AS total FROM views WHERE opens)
GROUP BY page_1, page_2, page_3, total HAVING visits >= 2 AND 200 * visits >= total"""


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank over the page transition graph.

    The damping factor is 0.85, and edges are the observed transitions, weighted by their
    count. The scores of all viewed pages sum to 1.
    """
    return networks.page_rank(Dataset(spark, folder).site_events())


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's shortest-path distance from the home page over observed transitions.

    A path may combine transitions from different visitors. The depth is null for an unreachable page, which
    visitors find only through an external entry point.
    """
    return networks.click_depth(Dataset(spark, folder).site_events())


CLICK_DEPTH_SQL = f"""{WITH_VIEWS},
levels(depth, pages, reached) AS (
    SELECT 0, ['/'], ['/']
    UNION ALL
    SELECT depth + 1, list(DISTINCT to_page), reached || list(DISTINCT to_page)
    FROM levels JOIN moves ON list_contains(pages, from_page) AND NOT list_contains(reached, to_page)
    GROUP BY depth, reached)
SELECT page, depth FROM (SELECT DISTINCT page FROM views)
LEFT JOIN (SELECT unnest(pages) AS page, depth FROM levels) USING (page)"""


def action_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users at each step of the view, click, purchase funnel, per company.

    Any of a user's views may start the one-hour conversion window. Each step must be strictly later than
    the previous one, on any page of the same company.
    """
    return conversion.action_funnel(Dataset(spark, folder).site_events())


ACTION_FUNNEL_SQL = f"""
SELECT v.company, count(DISTINCT v."user") AS viewed, count(DISTINCT c."user") AS clicked,
       count(DISTINCT p."user") AS purchased, purchased / viewed AS conversion
FROM {TIMELINE} v
LEFT JOIN (FROM {TIMELINE} WHERE action = 'click') c ON c."user" = v."user" AND c.company = v.company
    AND c."timestamp" > v."timestamp" AND c."timestamp" <= v."timestamp" + 3600000
LEFT JOIN (FROM {TIMELINE} WHERE action = 'purchase') p ON p."user" = v."user" AND p.company = v.company
    AND p."timestamp" > c."timestamp" AND p."timestamp" <= v."timestamp" + 3600000
WHERE v.action = 'view' AND v.company IS NOT NULL GROUP BY v.company"""


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each purchase to the user's last item page click in the preceding 24 hours.

    The click must be at the same company and strictly earlier. Unmatched purchases are kept with null click
    columns, and one click can be credited with several purchases.
    """
    return conversion.purchase_attribution(Dataset(spark, folder).site_events())


PURCHASE_ATTRIBUTION_SQL = f"""
SELECT p.event_id AS purchase_id, c.event_id AS click_id, c.page, p."timestamp" - c."timestamp" AS lag_ms
FROM (FROM site_events WHERE action = 'purchase' AND {TIMESTAMP_IN_RANGE}) p
LEFT JOIN (FROM {TIMELINE} WHERE action = 'click' AND starts_with(page, '/item/')) c
    ON c."user" = p."user" AND c.company = p.company
    AND c."timestamp" < p."timestamp" AND c."timestamp" >= p."timestamp" - 86400000
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY c."timestamp" DESC, c.event_id DESC) = 1"""


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-touch, last-touch and linear purchase attribution for each item page.

    A click on an item page counts toward the user's next purchase at that company, if it occurs within 24
    hours. Under each model, the credits sum to the number of purchases that have such a click.
    """
    return conversion.multi_touch_attribution(Dataset(spark, folder).site_events())


TOUCH_CREDITS_SQL = f"""
WITH touches AS (
    SELECT c.*, p.event_id AS purchase_id
    FROM (FROM {TIMELINE} WHERE action = 'click' AND starts_with(page, '/item/')) c
    JOIN (FROM {TIMELINE} WHERE action = 'purchase') p
        ON p."user" = c."user" AND p.company = c.company AND p."timestamp" - c."timestamp" BETWEEN 1 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p."timestamp", p.event_id DESC) = 1)
SELECT company, page, count(*) AS touches, count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = places) AS last_touch, sum(1 / places) AS linear
FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY "timestamp", event_id) AS place,
           count(*) OVER (PARTITION BY purchase_id) AS places
    FROM touches)
GROUP BY ALL"""


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Count the carts purchased, abandoned at the cart page and abandoned at checkout, per company and day.

    A cart is a session on the company's site that viewed the cart page. Only events after its first
    view of that page count toward its outcome.
    """
    return conversion.cart_abandonment(Dataset(spark, folder).site_events())


CART_OUTCOMES_SQL = f"""{_WITH_SITE_SESSIONS},
carts AS (SELECT company, "user", session, min("timestamp") AS cart_ms FROM numbered
          WHERE action = 'view' AND page = '/cart' GROUP BY ALL),
outcomes AS (
    SELECT company, cart_ms, count(*) FILTER ("timestamp" > cart_ms AND action = 'purchase') > 0 AS bought,
           count(*) FILTER ("timestamp" > cart_ms AND action = 'view' AND page = '/checkout') > 0 AS went_on
    FROM carts JOIN numbered USING (company, "user", session) GROUP BY company, "user", cart_ms)
SELECT company, {epoch_ms_to_date("cart_ms")} AS day, count(*) AS carts,
       count(*) FILTER (NOT bought AND NOT went_on) AS left_at_cart,
       count(*) FILTER (NOT bought AND went_on) AS left_at_checkout, count(*) FILTER (bought) AS purchased,
       count(*) FILTER (NOT bought) / count(*) AS abandonment
FROM outcomes GROUP BY company, day"""


def link_users_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Group the profile topic's users into identities: connected components linked by shared devices.

    All versions of a profile are used, and links are transitive: two users who each shared a device with a third
    have the same identity. Each identity is labelled with its first user in sort order.
    """
    dataset = Dataset(spark, folder)
    profiles = decode(
        dataset.profile_topic().read(),
        dataset.profile_subject(),
        fields=["user", "devices"],
        on_damage="skip",
    )
    return networks.identities(profiles)


LINKED_USERS_SQL = f"""{WITH_PROFILES},
owners AS (SELECT {field_values("user")}[1] AS "user", {field_values("devices")} AS devices FROM profiles),
uses AS (SELECT DISTINCT "user", unnest(devices) AS device FROM owners),
links AS (SELECT DISTINCT a."user" AS other, b."user" AS further FROM uses a JOIN uses b USING (device)),
reach("user", other) AS (
    SELECT "user", "user" FROM owners UNION SELECT "user", further FROM reach JOIN links USING (other))
SELECT "user", min(other) AS identity, count(*) AS members FROM reach GROUP BY ALL"""
