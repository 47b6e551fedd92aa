"""Jobs for incremental table updates and change tracking."""
