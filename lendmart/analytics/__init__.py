"""Circulation, collection and patron analytics beyond the standard reports."""
