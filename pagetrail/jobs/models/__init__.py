"""Models trained on the event log."""

from pagetrail.jobs.models.anomalies import unusual_visit_scores
from pagetrail.jobs.models.clusters import visit_behaviour_clusters
from pagetrail.jobs.models.prediction import contact_reach_model, next_action_model
from pagetrail.jobs.models.screening import scripted_visit_model

__all__ = [
    "contact_reach_model",
    "next_action_model",
    "scripted_visit_model",
    "unusual_visit_scores",
    "visit_behaviour_clusters",
]
