"""Staging and the star schema: one customer dimension, an order fact and an event fact."""
