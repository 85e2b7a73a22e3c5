"""Composed plans: the staffing plan over one set of inputs and the publishing run."""

from roster_engine.plans.staffing import StaffingPlan

__all__ = ["StaffingPlan"]
