"""Jobs for service requests and their spare part orders."""
