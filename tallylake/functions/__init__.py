"""Reusable column expressions shared by all layers."""
