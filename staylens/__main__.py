from staylens.cli import main

main()
