"""The three ranked reports and the daily jobs that build and publish them."""
