"""Who sent a message, relative to the conversation it belongs to.

A message is the agent's when ``fromId = agentId`` and the customer's when
``fromId = customerId``. The two tests are independent: a NULL on either side
makes a test false, both may hold (equal ids), and a third party (a
supervisor) passes neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_agent(from_id: str = "fromId", agent_id: str = "agentId") -> Column:
    """True when the agent of the conversation sent the message; never NULL."""
    return F.coalesce(F.col(from_id) == F.col(agent_id), F.lit(False))


def is_customer(from_id: str = "fromId", customer_id: str = "customerId") -> Column:
    """True when the customer of the conversation sent the message; never NULL."""
    return F.coalesce(F.col(from_id) == F.col(customer_id), F.lit(False))


def sender_side() -> Column:
    """'agent', else 'customer', else 'other' (third parties and NULL senders)."""
    return F.when(is_agent(), "agent").when(is_customer(), "customer").otherwise("other")
