"""Jobs for detecting false or careless hazard reports."""
