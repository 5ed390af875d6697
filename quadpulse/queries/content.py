"""Queries on events, posts, authors and their audience graphs."""

from pyspark.sql import DataFrame, SparkSession

from quadpulse.operators import attendance, graphs, posts, similarity
from quadpulse.sources.tables import read_actions
from quadpulse.vocabulary import LIKE


def rsvp_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's ordered student funnel: view, click, RSVP and check-in."""
    return attendance.rsvp_funnel(read_actions(spark, data_dir))


def attendance_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's attendees, walk-ins, cancellations, no-shows and expected attendees."""
    return attendance.roster(read_actions(spark, data_dir))


def event_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, return the top five other events by attendee overlap."""
    return similarity.find_similar_audiences(_read_attendances(spark, data_dir))


def attendance_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student communities as connected components of the co-attendance graph."""
    return graphs.find_communities(_read_attendances(spark, data_dir))


def attendance_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bipartite core of the attendance graph: regular attendees and their events."""
    return graphs.bipartite_core(_read_attendances(spark, data_dir))


def trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten posts by day-over-day growth in interactions."""
    return posts.get_trending_posts(read_actions(spark, data_dir))


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, abandoned drafts, views, likes and distinct audience members per author."""
    return posts.compute_author_reach(read_actions(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score student influence with PageRank, so likes from influential students weigh more."""
    return graphs.pagerank(posts.build_like_graph(read_actions(spark, data_dir)))


def approx_similar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of posts liked by similar sets of students, with no false negatives."""
    return similarity.find_similar_posts(
        attendance.distinct_user_targets(read_actions(spark, data_dir), LIKE)
    )


def _read_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.attendances(read_actions(spark, data_dir))
