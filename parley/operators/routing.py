"""Where hand-overs lead: escalation points among the agents.

Agents are linked by their hand-overs, whose number is a link's weight. Every agent's row carries
its outgoing links, so a round is one shuffle: rows send their messages along the links and to themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import shared_dir

ROUNDS = 8
"""Rounds between two checkpoints."""


def agent_links(handoffs: DataFrame) -> DataFrame:
    """Hand-overs from one agent to another, as (from_agent, to_agent, n)."""
    return handoffs.groupBy("from_agent", "to_agent").agg(F.count("*").alias("n"))


def _agents(links: DataFrame) -> DataFrame:
    """Per agent: hand-overs ``received`` and ``handed_over``, and the links to others."""
    out = F.struct(F.col("from_agent").alias("agentId"), F.lit(0).cast("long").alias("received"), F.col("n").alias("handed_over"), F.struct("to_agent", "n").alias("link"))
    in_ = F.struct(F.col("to_agent").alias("agentId"), F.col("n").alias("received"), F.lit(0).cast("long").alias("handed_over"), F.lit(None).alias("link"))
    return (
        links.select(F.inline(F.array(out, in_)))
        .groupBy("agentId")
        .agg(F.sum("received").alias("received"), F.sum("handed_over").alias("handed_over"), F.collect_list("link").alias("links"))
    )


def agent_escalation_rank(handoffs: DataFrame, follow: float = 0.85, error: float = 3e-4) -> DataFrame:
    """The share of steps that an endless walk along the hand-overs spends at each agent.

    The walk follows a hand-over of the current agent with probability ``follow`` and else starts anew at any agent; so it does
    where nobody was handed anything. Every start sends one unit on its way, of which each step passes on the share ``follow``. An agent's
    rank is all that ever passes by. What is still on its way when no agent has more than ``error`` of it changes
    no rank by more than that share.
    """
    shared_dir(handoffs.sparkSession)
    agents = _agents(agent_links(handoffs)).select(
        "*", F.lit(1.0).alias("passed"), F.lit(1.0).alias("moving")
    ).checkpoint()
    counts = agents.select("agentId", "received", "handed_over")
    state = agents.select("agentId", "handed_over", "links", "passed", "moving")
    while (state.agg(F.max("moving")).first()[0] or 0) > error:
        for _ in range(ROUNDS):
            stays = F.struct("agentId", "handed_over", "links", "passed", F.lit(0.0).alias("moving"))
            sends = F.transform("links", lambda link: F.struct(
                link["to_agent"].alias("agentId"), F.lit(None).cast("long").alias("handed_over"), F.lit(None).cast(agents.schema["links"].dataType).alias("links"),
                F.lit(0.0).alias("passed"), (follow * F.col("moving") * link["n"] / F.col("handed_over")).alias("moving")))
            state = (
                state.select(F.inline(F.concat(F.array(stays), sends)))
                .groupBy("agentId")
                .agg(F.max("handed_over").alias("handed_over"), F.first("links", ignorenulls=True).alias("links"), F.sum("passed").alias("passed"), F.sum("moving").alias("moving"))
                .withColumn("passed", F.col("passed") + F.col("moving"))
            )
        state = state.checkpoint()
    total = state.agg(F.sum("passed")).first()[0]
    return counts.join(state.select("agentId", (F.col("passed") / F.lit(total)).alias("rank_share")), "agentId")
