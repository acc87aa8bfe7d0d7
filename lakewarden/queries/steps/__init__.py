"""Individual job steps, each applied to full tables so it can be inspected in isolation."""
