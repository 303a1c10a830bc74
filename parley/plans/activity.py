"""Activity, access and community reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.functions.paths import classify_requests as classify
from parley.operators import access, analytics, engagement, graph, influence, recommend, resolve, sketches
from parley.plans.inputs import Tables


def room_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Messages and authors per room, UTC weekday and hour of day."""
    return analytics.room_activity_heatmap(Tables(spark, root).messages)


def flag_empty(spark: SparkSession, root: str) -> DataFrame:
    """Whether each message's content is exactly empty."""
    return analytics.flag_empty(Tables(spark, root).messages)


def room_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages, authors, empty messages and first and last times per room and UTC day."""
    return analytics.room_daily_activity(Tables(spark, root).messages)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages, rooms, empty messages and first and last times per author."""
    return analytics.user_activity(Tables(spark, root).messages)


def room_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per room, silent rooms included: message and author counts and the last message."""
    t = Tables(spark, root)
    return analytics.room_summary(t.rooms, t.messages)


def empty_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms that hold no message."""
    t = Tables(spark, root)
    return analytics.empty_rooms(t.rooms, t.messages)


def top_rooms_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest rooms of each UTC day."""
    return analytics.top_rooms_daily(Tables(spark, root).messages)


def top_posters_per_room(spark: SparkSession, root: str) -> DataFrame:
    """The three most active users of each room."""
    return analytics.top_posters_per_room(Tables(spark, root).messages)


def active_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Messages, distinct posters and distinct rooms per UTC day."""
    return analytics.active_users_daily(Tables(spark, root).messages)


def message_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Message sizes per room: count, total, longest, mean and blank messages."""
    return analytics.message_length_stats(Tables(spark, root).messages)


def user_room_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Messages and the last message time per (user, room)."""
    return analytics.user_room_matrix(Tables(spark, root).messages)


def conversation_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each room's messages split into bursts separated by more than 30 minutes of silence."""
    return analytics.conversation_bursts(Tables(spark, root).messages)


def flood_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Users who posted the same non-blank text at least three times in one room."""
    return analytics.flood_candidates(Tables(spark, root).messages)


def approx_active_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posters per UTC day, from HyperLogLog sketches."""
    return sketches.approx_active_users_daily(Tables(spark, root).messages)


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per room, from HyperLogLog sketches."""
    return sketches.approx_distinct_authors(Tables(spark, root).messages)


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile message length per room."""
    return sketches.approx_length_quantiles(Tables(spark, root).messages)


def sample_messages_per_room(spark: SparkSession, root: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of up to ``k`` messages per room."""
    return sketches.sample_messages_per_room(Tables(spark, root).messages, k, seed)


def room_user_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the user-room posting graph."""
    return graph.room_user_components(spark, Tables(spark, root).messages)


def room_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five rooms per user, popular in the user's community, that the user has not posted in."""
    t = Tables(spark, root)
    return recommend.room_recommendations(spark, t.messages, t.rooms)


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    """The route and room slug of every page request."""
    return classify(Tables(spark, root).requests)


def login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One session interval per login, capped at 14 days."""
    return access.login_sessions(Tables(spark, root).auth_events)


def gate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page request is public, allowed or redirected to login."""
    t = Tables(spark, root)
    return access.gate_requests(t.requests, t.auth_events)


def page_views_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests per route, with anonymous requests and login redirects."""
    t = Tables(spark, root)
    return access.page_views_by_route(t.requests, t.auth_events)


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Requests, room views and rooms visited per live session."""
    t = Tables(spark, root)
    return access.session_activity(t.auth_events, t.requests)


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the most login sessions live at one instant."""
    return access.concurrent_sessions(Tables(spark, root).auth_events)


def room_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Per requested room slug: views, allowed views, sessions and whether the slug names one room."""
    t = Tables(spark, root)
    return access.room_page_views(t.requests, t.auth_events, t.rooms)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many login sessions of each day got to the room list, into a room and on to a post."""
    t = Tables(spark, root)
    return engagement.session_funnel(t.auth_events, t.requests, t.messages)


def unread_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per user and room they visited, the messages since their latest visit, for digests."""
    t = Tables(spark, root)
    return engagement.unread_messages(t.messages, t.rooms, t.users, t.requests, t.auth_events)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each weekly cohort post again in later weeks."""
    return engagement.user_retention(Tables(spark, root).messages)


def room_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each room apart, to describe rooms and find them by topic."""
    return engagement.room_keywords(Tables(spark, root).messages)


def unauthenticated_posts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted frames whose named author wasn't logged in, since sockets take the name on trust."""
    t = Tables(spark, root)
    accepted = resolve.resolve(t.frames, t.users, t.rooms).filter("accepted")
    return engagement.unauthenticated_posts(accepted, t.auth_events)


def user_influence(spark: SparkSession, root: str) -> DataFrame:
    """How much others answer each user, answers of influential users counting more."""
    return influence.user_influence(Tables(spark, root).messages)
