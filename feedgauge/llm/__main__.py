from feedgauge.cli import main
from feedgauge.llm import jobs

main(modules=[jobs])
